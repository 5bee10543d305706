WITH sales AS (
    SELECT *, window_start + INTERVAL 1 MINUTE AS window_end,
           date_ingestion <= {latest_ingestion} - INTERVAL 180 HOUR AS in_first_run,
           date_ingestion <= {latest_ingestion} - INTERVAL 156 HOUR AS in_repair
    FROM {timed_sales}),
marked AS (
    SELECT *,
           coalesce(window_end + INTERVAL 10 MINUTE <= max(timestamp_event) FILTER (in_first_run) OVER (), false) AS closed
    FROM sales)
SELECT window_start, window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele,
       CASE WHEN NOT bool_or(closed) THEN 'run_two' WHEN NOT bool_or(in_first_run) THEN 'inserted'
            WHEN NOT bool_and(in_first_run) THEN 'updated' ELSE 'run_one' END AS origin
FROM marked
WHERE (in_repair OR NOT closed) AND window_end <= {final_watermark}
GROUP BY ALL
