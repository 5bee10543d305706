WITH sales AS (
    SELECT DISTINCT *, date_trunc('minute', timestamp_event) AS window_start
    FROM {ingested_rows} WHERE timestamp_event IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele
FROM sales
WHERE window_end <= (SELECT max(timestamp_event) - INTERVAL 10 MINUTE FROM sales)
GROUP BY ALL
