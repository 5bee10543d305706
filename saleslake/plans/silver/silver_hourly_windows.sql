SELECT heure AS window_start, heure + INTERVAL 1 HOUR AS window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele
FROM (SELECT *, date_trunc('hour', timestamp_event) AS heure FROM {timed_sales})
GROUP BY heure, client_id, client_nom, pays, segment
