WITH sales AS (
    SELECT *, CAST(date_trunc('week', min(sale_date) OVER (PARTITION BY client_id)) AS DATE) AS cohort_week
    FROM {client_sales}),
sizes AS (SELECT cohort_week, count(DISTINCT client_id) AS cohort_size FROM sales GROUP BY cohort_week)
SELECT cohort_week, CAST((sale_date - cohort_week) // 7 AS INT) AS week_no, cohort_size,
       count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention, sum(montant) AS ca_total
FROM sales JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
