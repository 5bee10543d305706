WITH messages AS (
    SELECT *, date_trunc('minute', timestamp_event) AS window_start,
           msg_time <= max(msg_time) OVER () - INTERVAL 72 HOUR AS comes_first
    FROM {topic_sales}),
judged AS (
    SELECT *, CASE
        WHEN window_start IS NULL THEN 'no_event_time'
        WHEN NOT comes_first AND window_start + INTERVAL 11 MINUTE <= max(timestamp_event) FILTER (comes_first) OVER ()
            THEN 'late'
        WHEN window_start + INTERVAL 11 MINUTE > max(timestamp_event) OVER () THEN 'open'
        ELSE 'counted' END AS fate
    FROM messages)
SELECT msg_partition, msg_offset, fate, window_start, client_id, client_nom, pays, segment,
       count(*) OVER same_row AS nb_achats, sum(montant) OVER same_row AS total_depense
FROM judged WHERE fate = 'counted'
WINDOW same_row AS (PARTITION BY window_start, client_id, client_nom, pays, segment)
UNION ALL BY NAME
SELECT msg_partition, msg_offset, fate, window_start FROM judged WHERE fate <> 'counted'
