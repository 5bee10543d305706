WITH hours AS (SELECT * FROM {hourly_revenue}),
baselines AS (
    SELECT h.heure, h.rounded, e.rounded AS earlier, median(e.rounded) OVER (PARTITION BY h.heure) AS usual
    FROM hours h JOIN hours e ON h.hour_no % 24 = e.hour_no % 24 AND h.hour_no - e.hour_no BETWEEN 24 AND 21 * 24
    WHERE h.hour_no >= 21 * 24),
spreads AS (SELECT heure, rounded, usual, median(abs(earlier - usual)) AS mad FROM baselines GROUP BY ALL)
SELECT heure, CAST(rounded AS DOUBLE) AS ca_horaire, CAST(usual AS DOUBLE) AS ca_median, CAST(mad AS DOUBLE) AS ca_mad,
       CASE WHEN mad = 0 THEN 'unknown' WHEN rounded - usual > 5 * mad THEN 'high'
            WHEN usual - rounded > 5 * mad THEN 'low' ELSE 'normal' END AS verdict
FROM spreads
