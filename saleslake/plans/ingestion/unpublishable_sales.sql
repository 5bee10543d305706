SELECT * REPLACE (make_timestamp(epoch_us(date_vente)) AS date_vente),
       CASE WHEN client_id IS NULL THEN 'no_client'
            WHEN client_id NOT IN (SELECT id FROM ref_clients) THEN 'unknown_client'
            WHEN produit_id IS NULL THEN 'no_product'
            WHEN produit_id NOT IN (SELECT id FROM ref_produits) THEN 'unknown_product' END AS reason
FROM ventes_saisies
WHERE vente_id NOT IN (SELECT vente_id FROM {published_fields})
