SELECT *, count(*) OVER copies AS nb_copies, max(date_ingestion) OVER copies AS last_ingestion
FROM {stored_rows}
WHERE coalesce(vente_id, client_id, produit_id, quantite, montant) IS NOT NULL
   OR coalesce("timestamp", client_nom, produit_nom, categorie, pays, segment) IS NOT NULL
WINDOW copies AS (PARTITION BY vente_id, client_id, produit_id, "timestamp", quantite, montant,
                               client_nom, produit_nom, categorie, pays, segment)
QUALIFY row_number() OVER (copies ORDER BY date_ingestion, timestamp_event NULLS LAST, jour NULLS LAST) = 1
