WITH sales AS (
    SELECT *, window_start + INTERVAL 1 MINUTE AS window_end,
           date_ingestion <= {latest_ingestion} - INTERVAL 180 HOUR AS in_first_run
    FROM {timed_sales}),
marked AS (
    SELECT *, max(timestamp_event) FILTER (in_first_run) OVER () - INTERVAL 10 MINUTE AS first_watermark FROM sales)
SELECT window_start, window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele
FROM marked
WHERE (in_first_run OR first_watermark IS NULL OR window_end > first_watermark) AND window_end <= {final_watermark}
GROUP BY ALL
