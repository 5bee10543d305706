WITH fields AS (
    SELECT CAST(date_ingestion AS DATE) AS ingestion_date,
           unnest(['client_nom', 'pays', 'segment', 'produit_nom', 'categorie']) AS field_name,
           unnest([client_id, client_id, client_id, produit_id, produit_id]) AS sold_id,
           unnest([c.id, c.id, c.id, p.id, p.id]) AS listed_id,
           unnest([b.client_nom, b.pays, b.segment, b.produit_nom, b.categorie]) AS sold,
           unnest([c.nom, c.pays, c.segment, p.nom, p.categorie]) AS listed
    FROM {stored_rows} b LEFT JOIN ref_clients c ON c.id = client_id LEFT JOIN ref_produits p ON p.id = produit_id)
SELECT ingestion_date, field_name,
       CASE WHEN sold_id IS NULL THEN 'no_id' WHEN listed_id IS NULL THEN 'unknown_id'
            WHEN sold IS NOT DISTINCT FROM listed THEN 'equal'
            WHEN sold IS NULL THEN 'null_in_sale' WHEN listed IS NULL THEN 'null_in_reference'
            WHEN regexp_replace(trim(lower(sold), ' '), ' +', ' ', 'g')
               = regexp_replace(trim(lower(listed), ' '), ' +', ' ', 'g') THEN 'spelling'
            ELSE 'different' END AS status,
       count(*) AS nb_rows, count(DISTINCT sold_id) AS nb_ids
FROM fields
GROUP BY ALL
