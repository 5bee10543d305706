SELECT CAST(timestamp_event AS DATE) AS sale_date, coalesce(p.categorie, s.categorie) AS categorie,
       count(*) AS nb_achats, CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS ca_total,
       max(montant) AS max_vente
FROM {ingested_rows} s LEFT JOIN ref_produits p ON p.id = produit_id
WHERE timestamp_event IS NOT NULL
GROUP BY 1, 2
