WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM ventes_bronze) ON COLUMNS(*) INTO NAME name VALUE nb),
layouts(table_name, columns) AS (VALUES
    ('bronze', ['vente_id bigint', 'client_id bigint', 'produit_id bigint', 'timestamp string', 'quantite int',
                'montant double', 'client_nom string', 'produit_nom string', 'categorie string', 'pays string',
                'segment string', 'timestamp_event timestamp', 'date_ingestion timestamp', 'jour string']),
    ('silver', ['window_start timestamp', 'window_end timestamp', 'client_id bigint', 'client_nom string',
                'pays string', 'segment string', 'total_quantite bigint', 'total_depense double', 'nb_achats bigint',
                'panier_moyen double', 'est_client_fidele boolean'])),
listed AS (SELECT table_name, unnest(columns) AS entry, generate_subscripts(columns, 1) AS ordinal FROM layouts)
SELECT table_name, split_part(entry, ' ', 1) AS column_name, CAST(ordinal AS INT) AS ordinal,
       split_part(entry, ' ', 2) AS data_type, entry = 'jour string' AS is_partition, coalesce(nb, 0) AS non_null_rows
FROM listed LEFT JOIN filled ON table_name = 'bronze' AND name = split_part(entry, ' ', 1)
