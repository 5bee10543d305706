SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS nb_missing,
       lag(msg_time) OVER w AS time_before, msg_time AS time_after
FROM {topic_objects}
WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY nb_missing > 0
