SELECT window_start, sum(total_depense) AS ca_horaire, CAST(sum(nb_achats) AS BIGINT) AS ventes_horaire
FROM {silver_rebuild}
WHERE window_start >= {latest_ingestion} - INTERVAL 1 DAY
GROUP BY ALL
