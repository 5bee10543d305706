-- What the published messages must decode to.
SELECT vente_id, client_id, produit_id,
       strftime(make_timestamp(epoch_us(date_vente)), '%Y-%m-%d %H:%M:%S') AS "timestamp",
       quantite, prix_unitaire * quantite AS montant,
       c.nom AS client_nom, p.nom AS produit_nom, categorie, pays, segment
FROM ventes_saisies JOIN ref_clients c ON c.id = client_id JOIN ref_produits p ON p.id = produit_id
