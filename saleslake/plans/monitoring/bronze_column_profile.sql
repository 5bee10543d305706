WITH cells AS (
    SELECT *, CASE WHEN column_name IN ('vente_id', 'client_id', 'produit_id', 'quantite', 'montant')
                   THEN TRY_CAST(text AS DOUBLE) ELSE length(text) END AS magnitude
    FROM (SELECT CAST(date_ingestion AS DATE) AS ingestion_date,
                 CAST(COLUMNS(* EXCLUDE (timestamp_event, date_ingestion, jour)) AS VARCHAR)
          FROM {stored_rows})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date)))))
SELECT ingestion_date, column_name, count(*) AS nb_rows, count(*) - count(text) AS nb_null,
       count(*) FILTER (trim(text, ' ') = '') AS nb_blank,
       CASE WHEN column_name = 'montant' THEN count(DISTINCT magnitude) ELSE count(DISTINCT text) END AS nb_distinct,
       min(magnitude) AS min_value, max(magnitude) AS max_value
FROM cells
GROUP BY ingestion_date, column_name
