WITH sales AS (SELECT * FROM {ingested_rows}),
windows AS (
    SELECT date_trunc('minute', timestamp_event) + INTERVAL 1 MINUTE AS window_end, client_id, client_nom, pays,
           segment, count(*) AS sales, sum(montant) AS spend
    FROM sales GROUP BY ALL)
SELECT pays, segment, count(*) AS nb_fenetres, count(*) FILTER (sales >= 2) AS nb_fenetres_fideles,
       CAST(sum(sales) AS BIGINT) AS total_ventes, sum(spend) AS ca_total
FROM windows
WHERE window_end <= (SELECT max(timestamp_event) - INTERVAL 10 MINUTE FROM sales)
GROUP BY ALL
