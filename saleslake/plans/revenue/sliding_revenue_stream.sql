SELECT opening AS window_start, opening + INTERVAL 15 MINUTE AS window_end, pays, count(*) AS nb_achats,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, avg(montant) AS panier_moyen
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp_event) - to_minutes(unnest([0, 5, 10])) AS opening
      FROM {timed_sales})
WHERE window_end <= {final_watermark}
GROUP BY opening, pays
