WITH flagged AS (
    SELECT *, timestamp_event - INTERVAL 30 MINUTE
              > lag(timestamp_event) OVER (PARTITION BY client_id ORDER BY timestamp_event) AS opens
    FROM {client_sales}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY timestamp_event) AS session_no FROM flagged)
SELECT client_id, min(timestamp_event) AS session_start, max(timestamp_event) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS nb_achats, count(DISTINCT produit_id) AS nb_produits, sum(montant) AS total_depense
FROM numbered
GROUP BY client_id, session_no
HAVING session_end <= (SELECT max(timestamp_event) - INTERVAL 10 MINUTE FROM flagged)
