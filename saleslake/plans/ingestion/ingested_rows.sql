-- The Bronze row of each message, but for the time at which it is processed.
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, value, doc) FROM {topic_sales}
