WITH clients AS (
    SELECT last(segment ORDER BY timestamp_event, segment) FILTER (segment IS NOT NULL) AS segment, count(*) AS sales,
           count(DISTINCT window_start) AS minutes, count(DISTINCT sale_date) AS days, sum(montant) AS spend
    FROM {client_sales} GROUP BY client_id)
SELECT segment, count(*) AS nb_clients, count(*) FILTER (sales = 1) AS nb_one_time,
       count(*) FILTER (sales > minutes) AS nb_with_loyal_window, count(*) FILTER (days >= 2) AS nb_returning,
       nb_returning / nb_clients AS repeat_rate, coalesce(sum(spend) FILTER (days >= 2), 0) AS ca_returning
FROM clients
GROUP BY segment
