-- The rows that replaying the topic adds to Bronze, but for the time at which they are processed.
SELECT DISTINCT n.*
FROM {ingested_rows} n ANTI JOIN ventes_bronze b
    ON (n.vente_id, n.client_id, n.produit_id, n."timestamp", n.quantite, n.montant,
        n.client_nom, n.produit_nom, n.categorie, n.pays, n.segment)
    IS NOT DISTINCT FROM (b.vente_id, b.client_id, b.produit_id, b."timestamp", b.quantite, b.montant,
                          b.client_nom, b.produit_nom, b.categorie, b.pays, b.segment)
WHERE coalesce(vente_id, client_id, produit_id, quantite, montant) IS NOT NULL
   OR coalesce("timestamp", client_nom, produit_nom, categorie, pays, segment) IS NOT NULL
