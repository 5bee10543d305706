SELECT CASE WHEN row_date < CAST({latest_ingestion} AS DATE) - 28 THEN 'archive' ELSE 'bronze' END AS table_name,
       jour, count(*) AS nb_rows, sum(montant) AS total_montant, min(row_date) AS first_date, max(row_date) AS last_date
FROM (SELECT *, CAST(coalesce(timestamp_event, date_ingestion) AS DATE) AS row_date FROM {stored_rows})
GROUP BY 1, 2
