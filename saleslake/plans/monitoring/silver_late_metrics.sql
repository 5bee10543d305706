SELECT CAST(date_ingestion AS DATE) AS ingestion_date, count(DISTINCT date_ingestion) AS nb_batches,
       count(*) AS nb_rows, count(*) - count(timestamp_event) AS nb_no_event_time,
       count(*) FILTER (is_dropped) AS nb_dropped, coalesce(sum(montant) FILTER (is_dropped), 0) AS montant_dropped,
       max(max(timestamp_event)) OVER (ORDER BY ingestion_date) - INTERVAL 10 MINUTE AS watermark_after
FROM (SELECT *, window_end <= high_water - INTERVAL 10 MINUTE AS is_dropped FROM {rows_with_high_water})
GROUP BY ingestion_date
