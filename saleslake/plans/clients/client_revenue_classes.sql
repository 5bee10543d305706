WITH clients AS (
    SELECT client_id, CAST(100 * round(sum(CAST(montant AS DECIMAL(30, 8))), 2) AS HUGEINT) AS cents
    FROM {client_sales} GROUP BY client_id HAVING cents > 0),
ranked AS (
    SELECT *, row_number() OVER w AS row_no, sum(cents) OVER w - cents AS ahead, sum(cents) OVER () AS total
    FROM clients WINDOW w AS (ORDER BY cents DESC, client_id))
SELECT client_id, cents / 100 AS total_depense, row_no, (ahead + cents) / total AS cumulative_share,
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
