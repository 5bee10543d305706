-- The true numbers that the sketches estimate.
WITH sales AS (SELECT * FROM {client_sales}),
days AS (SELECT sale_date, segment, count(*) AS nb_achats FROM sales GROUP BY ALL)
SELECT d.sale_date, d.segment, nb_achats,
       count(DISTINCT client_id) FILTER (d.sale_date = s.sale_date) AS clients_1d,
       count(DISTINCT client_id) FILTER (d.sale_date - s.sale_date < 7) AS clients_7d,
       count(DISTINCT client_id) AS clients_28d
FROM days d JOIN sales s ON d.segment IS NOT DISTINCT FROM s.segment AND d.sale_date - s.sale_date BETWEEN 0 AND 27
GROUP BY ALL
