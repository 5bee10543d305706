WITH gaps AS (
    SELECT lag(date_ingestion) OVER (ORDER BY date_ingestion) AS gap_start, date_ingestion AS gap_end
    FROM (SELECT DISTINCT date_ingestion FROM {stored_rows})),
after_gap AS (
    SELECT *, timestamp_event > gap_start AND timestamp_event <= gap_end - INTERVAL 10 MINUTE AS is_backlog
    FROM gaps JOIN {stored_rows} ON date_ingestion = gap_end
    WHERE gap_end > gap_start + INTERVAL 30 MINUTE)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, count(*) AS nb_rows_after,
       count(*) FILTER (is_backlog) AS nb_backlog, coalesce(sum(montant) FILTER (is_backlog), 0) AS montant_backlog
FROM after_gap
GROUP BY ALL
