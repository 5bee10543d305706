WITH due AS (
    SELECT sale_date, count(*) AS sales, round(sum(CAST(montant AS DECIMAL(30, 8))), 2) AS revenue
    FROM {timed_sales} GROUP BY ALL),
held AS (
    SELECT CAST(window_start AS DATE) AS sale_date, CAST(sum(nb_achats) AS BIGINT) AS sales,
           round(sum(CAST(total_depense AS DECIMAL(30, 8))), 2) AS revenue
    FROM {silver_stream_restart} GROUP BY ALL)
SELECT sale_date, due.sales AS nb_in_bronze, coalesce(held.sales, 0) AS nb_in_silver,
       nb_in_bronze - nb_in_silver AS nb_missing,
       CAST(coalesce(due.revenue, 0) - coalesce(held.revenue, 0) AS DOUBLE) AS montant_missing,
       CASE WHEN nb_missing > 0 THEN 'short' ELSE 'complete' END AS status
FROM due LEFT JOIN held USING (sale_date)
