WITH objects AS (
    SELECT *, CAST(msg_time AS DATE) AS msg_date, count(*) OVER (PARTITION BY CAST(msg_time AS DATE)) AS day_messages
    FROM {topic_objects} WHERE doc IS NOT NULL),
entries AS (
    SELECT msg_partition, msg_offset, msg_time, msg_date, day_messages, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM objects),
fields AS (SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY msg_partition, msg_offset, field_name))
SELECT msg_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS nb_messages, count(*) / max(day_messages) AS share, min(msg_time) AS first_seen,
       field_name IN ('vente_id', 'client_id', 'produit_id', 'timestamp', 'quantite', 'montant', 'client_nom',
                      'produit_nom', 'categorie', 'pays', 'segment') AS in_schema
FROM fields
GROUP BY ALL
