SELECT jour, canal, count(*) AS nb_rows, count(frais_port) AS nb_with_frais,
       sum(montant) AS total_montant, sum(frais_port) AS total_frais_port
FROM (
    SELECT jour, montant FROM ventes_bronze
    UNION ALL BY NAME
    SELECT jour, montant, doc ->> 'canal' AS canal,
           CASE WHEN json_type(doc, 'frais_port') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> 'frais_port' AS DOUBLE) END AS frais_port
    FROM {topic_sales})
GROUP BY jour, canal
