-- The true counts that the frequent-items sketch estimates.
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, client_id,
       CAST(sum(count(*)) OVER (PARTITION BY week_start) AS BIGINT) AS week_sales, count(*) AS nb_achats
FROM {client_sales}
GROUP BY week_start, client_id
