-- The Bronze rows that have an event time, with its minute and date.
SELECT *, date_trunc('minute', timestamp_event) AS window_start, CAST(timestamp_event AS DATE) AS sale_date
FROM {stored_rows}
WHERE timestamp_event IS NOT NULL
