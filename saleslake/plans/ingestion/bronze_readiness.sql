SELECT count(*) AS nb_rows, count(timestamp_event) AS nb_with_event_time,
       min(timestamp_event) AS first_event, max(timestamp_event) AS last_event,
       count(DISTINCT date_ingestion) AS nb_batches, max(date_ingestion) AS last_ingestion,
       count(DISTINCT [jour]) AS nb_partitions
FROM {stored_rows}
