-- Revenue in every hour of the 49 days that end with the latest ingestion, unrounded and to the cent.
WITH hours AS (
    SELECT hour_no, CAST({latest_ingestion} AS DATE) - 48 + to_hours(hour_no) AS heure FROM range(49 * 24) r(hour_no))
SELECT hour_no, heure, coalesce(sum(montant), 0) AS revenue,
       coalesce(round(sum(CAST(montant AS DECIMAL(30, 8))), 2), 0) AS rounded
FROM hours LEFT JOIN {timed_sales} ON date_trunc('hour', timestamp_event) = heure
GROUP BY ALL
