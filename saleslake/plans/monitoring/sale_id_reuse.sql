WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY vente_id, client_id, produit_id, "timestamp", quantite, montant,
                                              client_nom, produit_nom, categorie, pays, segment) AS copy_no
    FROM {stored_rows} WHERE vente_id IS NOT NULL)
SELECT vente_id, count(*) AS nb_rows, count(*) FILTER (copy_no = 1) AS nb_sales,
       CASE WHEN nb_sales = 1 THEN 'resent' WHEN nb_sales = nb_rows THEN 'reused' ELSE 'both' END AS kind,
       coalesce(sum(montant) FILTER (copy_no > 1), 0) AS montant_resent,
       min(timestamp_event) AS first_event, max(timestamp_event) AS last_event
FROM copies
GROUP BY vente_id
HAVING nb_rows >= 2
