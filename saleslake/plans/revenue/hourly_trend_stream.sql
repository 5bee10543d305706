SELECT date_trunc('hour', window_start) AS heure, pays, segment, count(*) AS nb_fenetres,
       count(*) FILTER (est_client_fidele) AS nb_fenetres_fideles, CAST(sum(nb_achats) AS BIGINT) AS ventes_horaire,
       sum(total_depense) AS ca_horaire
FROM {silver_rebuild}
WHERE heure + INTERVAL 1 HOUR <= {final_watermark}
GROUP BY ALL
