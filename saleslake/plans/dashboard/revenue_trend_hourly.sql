SELECT date_trunc('hour', window_start) AS heure, sum(ca_horaire) AS ca_horaire,
       CAST(sum(ventes_horaire) AS BIGINT) AS ventes_horaire
FROM {revenue_trend}
GROUP BY ALL
