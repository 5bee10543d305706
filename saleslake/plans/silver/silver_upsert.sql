WITH sales AS (
    SELECT *, false AS is_new FROM {stored_rows} UNION ALL BY NAME SELECT *, true AS is_new FROM {ingested_rows})
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM (SELECT *, date_trunc('minute', timestamp_event) AS window_start FROM sales WHERE timestamp_event IS NOT NULL)
GROUP BY ALL
