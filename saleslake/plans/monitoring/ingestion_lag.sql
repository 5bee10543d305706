WITH hours AS (
    SELECT date_trunc('hour', date_ingestion) AS ingestion_hour, count(*) AS nb_rows,
           count(*) FILTER (lag < 0) AS nb_ahead, count(*) FILTER (lag > 600) AS nb_over_10_min,
           list(lag ORDER BY lag) AS lags
    FROM (SELECT *, (epoch_us(date_ingestion) - epoch_us(timestamp_event)) / 1e6 AS lag FROM {timed_sales})
    GROUP BY ALL)
SELECT * EXCLUDE (lags), lags[(50 * nb_rows + 99) // 100] AS lag_p50, lags[(95 * nb_rows + 99) // 100] AS lag_p95,
       lags[(99 * nb_rows + 99) // 100] AS lag_p99, lags[nb_rows] AS lag_max
FROM hours
