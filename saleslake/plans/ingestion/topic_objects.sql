-- Each message, with its text as doc if that is one JSON object.
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, value,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN CAST(text AS JSON) END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM ventes_topic)
