SELECT client_id, CAST(greatest(CAST({latest_ingestion} AS DATE) - max(sale_date), 0) AS INT) AS recency_days,
       count(*) AS nb_achats, coalesce(sum(montant), 0) AS total_depense
FROM {client_sales}
GROUP BY client_id
