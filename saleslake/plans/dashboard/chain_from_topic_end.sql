WITH messages AS (SELECT *, max(msg_time) OVER () AS closing FROM {topic_sales}),
sales AS (
    SELECT 0 AS delivery, * FROM {stored_rows}
    UNION ALL BY NAME
    SELECT if(msg_time <= closing - INTERVAL 72 HOUR, 1, 2) AS delivery, *
    FROM messages WHERE msg_time > closing - INTERVAL 144 HOUR),
counted AS (
    SELECT *, date_trunc('minute', timestamp_event) AS window_start, window_start + INTERVAL 11 MINUTE AS closes_at
    FROM sales
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY closes_at <= max(timestamp_event) OVER () AND coalesce(closes_at > max(timestamp_event) OVER earlier, true)),
windows AS (
    SELECT window_start, client_id, client_nom, pays, segment, count(*) AS sales, sum(montant) AS spend
    FROM counted GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS sale_date, pays, segment, count(*) AS nb_fenetres,
       count(*) FILTER (sales >= 2) AS nb_fenetres_fideles, CAST(sum(sales) AS BIGINT) AS total_ventes,
       sum(spend) AS ca_total
FROM windows
GROUP BY ALL
