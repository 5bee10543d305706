-- What Silver holds when each refresh begins: the topic comes in three parts, and refresh n follows part n - 1.
WITH sales AS (
    SELECT *, date_trunc('minute', timestamp_event) + INTERVAL 11 MINUTE AS closes_at,
           epoch_us(msg_time) - epoch_us(min(msg_time) OVER ()) AS elapsed,
           epoch_us(max(msg_time) OVER () + INTERVAL 1 SECOND) - epoch_us(min(msg_time) OVER ()) AS span,
           CASE WHEN elapsed < span // 3 THEN 1 WHEN elapsed < 2 * span // 3 THEN 2 ELSE 3 END AS part
    FROM {topic_sales}),
seen AS (
    SELECT CAST(n AS INT) AS refresh_no, (SELECT max(timestamp_event) FROM sales WHERE part < n) AS latest
    FROM range(1, 5) AS numbers(n)),
in_time AS (
    SELECT sales.* FROM sales JOIN seen ON refresh_no = part WHERE coalesce(closes_at > latest, true)),
windows AS (
    SELECT closes_at, client_id, client_nom, pays, segment, count(*) AS sales FROM in_time GROUP BY ALL)
SELECT refresh_no, count(sales) AS nb_fenetres, CAST(sum(sales) AS BIGINT) AS total_ventes
FROM seen LEFT JOIN windows ON closes_at <= latest
GROUP BY refresh_no
