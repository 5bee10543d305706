-- The figures that compaction must leave unchanged.
SELECT jour, count(*) AS nb_rows, count(DISTINCT date_ingestion) AS nb_batches,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_montant
FROM ventes_bronze
GROUP BY jour
