WITH allowances AS (SELECT unnest([0, 1, 10, 60, 360, 1440]) AS allowance_minutes),
judged AS (
    SELECT *, window_end <= high_water - to_minutes(allowance_minutes) AS is_dropped
    FROM (SELECT *, unnest([0, 1, 10, 60, 360, 1440]) AS allowance_minutes FROM {rows_with_high_water})
    WHERE window_end IS NOT NULL),
windows AS (
    SELECT allowance_minutes, count(*) AS sales, count(*) FILTER (is_dropped) AS dropped,
           sum(montant) FILTER (is_dropped) AS amount
    FROM judged GROUP BY allowance_minutes, window_end, client_id, client_nom, pays, segment)
SELECT allowance_minutes, CAST(coalesce(sum(dropped), 0) AS BIGINT) AS nb_dropped,
       coalesce(sum(amount), 0) AS montant_dropped, count(*) FILTER (dropped = sales) AS windows_lost,
       count(*) FILTER (dropped > 0 AND dropped < sales) AS windows_understated,
       count(*) FILTER (sales >= 2 AND sales - dropped = 1) AS loyalty_flags_lost
FROM allowances LEFT JOIN windows USING (allowance_minutes)
GROUP BY ALL
