WITH moments AS (
    SELECT client_id, timestamp_event, max([lower(trim(pays, ' ')), lower(trim(segment, ' '))]) AS pair,
           count(*) AS sales
    FROM {client_sales} WHERE trim(pays, ' ') <> '' AND trim(segment, ' ') <> ''
    GROUP BY ALL),
flagged AS (
    SELECT *, pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY client_id ORDER BY timestamp_event) AS opens
    FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY timestamp_event) AS period FROM flagged)
SELECT client_id, CAST(period AS INT) AS version_no, pair[1] AS pays, pair[2] AS segment,
       min(timestamp_event) AS valid_from,
       lead(min(timestamp_event)) OVER (PARTITION BY client_id ORDER BY period) AS valid_to,
       CAST(sum(sales) AS BIGINT) AS nb_achats
FROM numbered
GROUP BY client_id, period, pair
