SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN vente_id IS NULL OR client_id IS NULL OR produit_id IS NULL THEN 'bad_id'
            WHEN timestamp_event IS NULL OR length("timestamp") <> 19 THEN 'bad_time'
            WHEN quantite IS NULL OR quantite NOT BETWEEN 1 AND 5 THEN 'bad_quantity'
            WHEN montant IS NULL OR montant <= 0 THEN 'bad_amount' END AS reason,
       CAST(octet_length(value) AS INT) AS nb_bytes
FROM {topic_sales}
WHERE reason IS NOT NULL
