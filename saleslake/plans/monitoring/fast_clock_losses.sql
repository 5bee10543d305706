WITH marked AS (
    SELECT *, (epoch_us(timestamp_event) - epoch_us(date_ingestion)) / 1e6 AS lead_seconds,
           max(timestamp_event) FILTER (timestamp_event <= date_ingestion) OVER (
               ORDER BY epoch_us(date_ingestion) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS credible
    FROM {rows_with_high_water}
    WHERE timestamp_event IS NOT NULL),
judged AS (
    SELECT *, window_end <= high_water - INTERVAL 10 MINUTE AS is_dropped,
           is_dropped AND (credible IS NULL OR window_end > credible - INTERVAL 10 MINUTE) AS is_closed_out
    FROM marked)
SELECT CAST(date_ingestion AS DATE) AS ingestion_date, count(*) FILTER (lead_seconds > 0) AS nb_ahead,
       max(lead_seconds) FILTER (lead_seconds > 0) AS max_lead_seconds, count(*) FILTER (is_dropped) AS nb_dropped,
       count(*) FILTER (is_closed_out) AS nb_closed_out,
       coalesce(sum(montant) FILTER (is_closed_out), 0) AS montant_closed_out
FROM judged
GROUP BY ALL
