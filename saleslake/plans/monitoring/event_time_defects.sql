SELECT CAST(date_ingestion AS DATE) AS ingestion_date,
       CASE WHEN coalesce(trim("timestamp", ' '), '') = '' THEN 'missing'
            WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d')
                 AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL THEN 'not_converted'
            WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d') THEN 'impossible'
            WHEN regexp_matches("timestamp", '^\d\d?[/.-]\d\d?[/.-]\d{4}') THEN 'day_first'
            ELSE 'not_a_time' END AS defect,
       count(*) AS nb_rows, coalesce(sum(montant), 0) AS montant_lost, min("timestamp") AS example
FROM {stored_rows}
WHERE timestamp_event IS NULL
GROUP BY ALL
