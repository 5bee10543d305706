-- What each client did before and during the last two weeks, which the models try to predict.
SELECT client_id, count(*) FILTER (age >= 14) AS nb_achats, max(timestamp_event) FILTER (age >= 14) AS last_sale,
       bool_or(age BETWEEN 0 AND 13) AS bought_again,
       coalesce(sum(montant) FILTER (age BETWEEN 14 AND 27), 0) AS spend_before,
       coalesce(sum(montant) FILTER (age BETWEEN 0 AND 13), 0) AS spend_actual
FROM (SELECT *, CAST({latest_ingestion} AS DATE) - sale_date AS age FROM {client_sales})
GROUP BY client_id
HAVING nb_achats > 0
