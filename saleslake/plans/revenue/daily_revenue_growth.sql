WITH calendar AS (
    SELECT pays, back, CAST({latest_ingestion} AS DATE) - CAST(back AS INT) AS sale_date
    FROM (SELECT pays, unnest(range(35)) AS back FROM (SELECT DISTINCT pays FROM {timed_sales}))),
days AS (
    SELECT c.pays, c.sale_date, back, count(s.sale_date) AS nb_achats,
           CAST(coalesce(round(sum(CAST(montant AS DECIMAL(30, 8))), 2), 0) AS DOUBLE) AS ca_jour
    FROM calendar c LEFT JOIN {timed_sales} s ON c.pays IS NOT DISTINCT FROM s.pays AND c.sale_date = s.sale_date
    GROUP BY ALL)
SELECT pays, sale_date, nb_achats, ca_jour, avg(ca_jour) OVER (w ROWS 6 PRECEDING) AS ca_moyen_7j,
       CASE WHEN lag(ca_jour, 7) OVER w > 0 THEN ca_jour / lag(ca_jour, 7) OVER w END AS ratio_7j,
       sum(ca_jour) FILTER (back < 28) OVER w AS ca_cumule
FROM days
WINDOW w AS (PARTITION BY pays ORDER BY sale_date)
QUALIFY back < 28
