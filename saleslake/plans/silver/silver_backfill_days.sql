SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele
FROM (SELECT *, CAST({latest_ingestion} AS DATE) AS today FROM {timed_sales})
WHERE date_ingestion < today - 6 OR sale_date BETWEEN today - 7 AND today - 5
GROUP BY ALL
