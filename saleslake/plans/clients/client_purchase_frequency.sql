WITH days AS (
    SELECT client_id, sale_date - lag(sale_date) OVER w AS gap, sale_date - CAST(row_number() OVER w AS INT) AS streak
    FROM (SELECT DISTINCT client_id, sale_date FROM {client_sales})
    WINDOW w AS (PARTITION BY client_id ORDER BY sale_date)),
rhythm AS (
    SELECT client_id, CAST(count(*) AS INT) AS active_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
           CAST(max(gap) AS INT) AS max_gap_days, CAST(max(streak_days) AS INT) AS longest_streak_days
    FROM (SELECT *, count(*) OVER (PARTITION BY client_id, streak) AS streak_days FROM days) GROUP BY client_id),
totals AS (
    SELECT client_id, count(*) AS nb_achats, sum(montant) AS total_depense,
           min(timestamp_event) AS first_sale, max(timestamp_event) AS last_sale
    FROM {client_sales} GROUP BY client_id)
SELECT * FROM totals JOIN rhythm USING (client_id)
