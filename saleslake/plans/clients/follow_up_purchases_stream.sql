WITH sales AS (SELECT * FROM {client_sales}),
triggers AS (SELECT DISTINCT client_id, timestamp_event AS trigger_time FROM sales WHERE montant > 500)
SELECT client_id, trigger_time, count(*) AS nb_follow_ups, min(timestamp_event) AS first_follow_up,
       sum(montant) AS montant_follow_ups
FROM triggers JOIN sales USING (client_id)
WHERE timestamp_event > trigger_time AND timestamp_event <= trigger_time + INTERVAL 10 MINUTE
GROUP BY ALL
