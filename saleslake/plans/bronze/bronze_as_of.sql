WITH versions AS (
    SELECT days_back, {latest_ingestion} - to_days(days_back) AS as_of FROM (VALUES (0), (1), (7), (28)) v(days_back))
SELECT days_back, jour, as_of, count(*) AS nb_rows, sum(montant) AS total_montant, max(timestamp_event) AS last_event
FROM {stored_rows} JOIN versions ON date_ingestion <= as_of
GROUP BY ALL
