-- Each message with its payload fields, event time and day key.
WITH fields AS (
    SELECT *,
        CASE WHEN json_type(doc, 'vente_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'vente_id' AS BIGINT) END AS vente_id,
        CASE WHEN json_type(doc, 'client_id') LIKE '%BIGINT'
             THEN TRY_CAST(doc ->> 'client_id' AS BIGINT) END AS client_id,
        CASE WHEN json_type(doc, 'produit_id') LIKE '%BIGINT'
             THEN TRY_CAST(doc ->> 'produit_id' AS BIGINT) END AS produit_id,
        doc ->> 'timestamp' AS "timestamp",
        CASE WHEN json_type(doc, 'quantite') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'quantite' AS INT) END AS quantite,
        CASE WHEN json_type(doc, 'montant') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(doc ->> 'montant' AS DOUBLE) END AS montant,
        doc ->> 'client_nom' AS client_nom, doc ->> 'produit_nom' AS produit_nom, doc ->> 'categorie' AS categorie,
        doc ->> 'pays' AS pays, doc ->> 'segment' AS segment
    FROM {topic_objects})
SELECT *,
    CASE WHEN regexp_matches("timestamp", '^\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d')
         THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS timestamp_event,
    nullif(left("timestamp", 10), '') AS jour
FROM fields
