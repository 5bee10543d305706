-- A minute is closed by the first arrival of any sale from eleven or more minutes later.
WITH minutes AS (
    SELECT window_start, min(min(date_ingestion)) OVER (
               ORDER BY window_start RANGE BETWEEN INTERVAL 11 MINUTE FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM {timed_sales}
    GROUP BY window_start)
SELECT date_trunc('hour', window_start) AS heure, count(*) AS nb_periods, count(*) - count(delay) AS nb_open,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(closed_at) - epoch_us(window_start)) / 1e6 - 60 AS delay FROM minutes)
GROUP BY ALL
