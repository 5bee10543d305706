SELECT jour, count(*) AS nb_messages, count(*) FILTER (msg_time < opening + INTERVAL 72 HOUR) AS nb_first_run,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_montant
FROM (SELECT *, min(msg_time) OVER () AS opening FROM {topic_sales})
WHERE msg_time >= opening + INTERVAL 24 HOUR
GROUP BY jour
