SELECT vente_id, client_id, produit_id, timestamp_event, categorie, quantite, montant,
       montant / quantite AS prix_unitaire,
       CASE WHEN montant < prix_min * quantite THEN prix_min ELSE prix_max END AS prix_limite,
       CASE WHEN montant < prix_min * quantite THEN 'below' ELSE 'above' END AS violation
FROM {stored_rows} JOIN ref_tarifs USING (categorie)
WHERE quantite > 0 AND montant NOT BETWEEN prix_min * quantite AND prix_max * quantite
