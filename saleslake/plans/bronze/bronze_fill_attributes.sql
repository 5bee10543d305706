WITH found AS (
    SELECT b.*,
        CASE WHEN coalesce(trim(b.client_nom, ' '), '') = '' AND trim(c.nom, ' ') <> '' THEN c.nom END AS f1,
        CASE WHEN coalesce(trim(b.produit_nom, ' '), '') = '' AND trim(p.nom, ' ') <> '' THEN p.nom END AS f2,
        CASE WHEN coalesce(trim(b.categorie, ' '), '') = '' AND trim(p.categorie, ' ') <> '' THEN p.categorie END AS f3,
        CASE WHEN coalesce(trim(b.pays, ' '), '') = '' AND trim(c.pays, ' ') <> '' THEN c.pays END AS f4,
        CASE WHEN coalesce(trim(b.segment, ' '), '') = '' AND trim(c.segment, ' ') <> '' THEN c.segment END AS f5
    FROM {stored_rows} b LEFT JOIN ref_clients c ON c.id = client_id LEFT JOIN ref_produits p ON p.id = produit_id)
SELECT * EXCLUDE (f1, f2, f3, f4, f5)
         REPLACE (coalesce(f1, client_nom) AS client_nom, coalesce(f2, produit_nom) AS produit_nom,
                  coalesce(f3, categorie) AS categorie, coalesce(f4, pays) AS pays, coalesce(f5, segment) AS segment),
       CAST(list_count([f1, f2, f3, f4, f5]) AS INT) AS nb_filled
FROM found
