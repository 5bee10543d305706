-- Bronze, with its instants as UTC wall-clock times.
SELECT * REPLACE (
    make_timestamp(epoch_us(timestamp_event)) AS timestamp_event,
    make_timestamp(epoch_us(date_ingestion)) AS date_ingestion)
FROM ventes_bronze
