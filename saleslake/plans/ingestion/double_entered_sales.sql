SELECT client_id, produit_id, make_timestamp(epoch_us(date_vente)) AS date_vente, quantite, prix_unitaire,
       count(*) AS nb_entries, min(vente_id) AS first_vente_id, max(vente_id) AS last_vente_id,
       sum(prix_unitaire * quantite) - max(prix_unitaire * quantite) AS montant_surplus
FROM ventes_saisies
GROUP BY ALL
HAVING count(*) >= 2
