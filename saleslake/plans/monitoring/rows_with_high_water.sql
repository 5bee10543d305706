-- Each Bronze row with the end of its window and the greatest event time of all earlier batches.
SELECT *, date_trunc('minute', timestamp_event) + INTERVAL 1 MINUTE AS window_end,
       max(timestamp_event) OVER (
           ORDER BY epoch_us(date_ingestion) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
FROM {stored_rows}
