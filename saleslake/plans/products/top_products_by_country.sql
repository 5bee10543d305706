WITH revenue AS (
    SELECT pays, produit_id, round(sum(CAST(montant AS DECIMAL(30, 8))), 2) AS amount, count(*) AS nb_achats
    FROM {timed_sales} WHERE produit_id IS NOT NULL AND montant IS NOT NULL GROUP BY ALL)
SELECT pays, CAST(row_number() OVER (country ORDER BY amount DESC, produit_id) AS INT) AS row_no, produit_id,
       nom AS produit_nom, CAST(amount AS DOUBLE) AS ca_total, nb_achats,
       CASE WHEN sum(amount) OVER country > 0 THEN ca_total / CAST(sum(amount) OVER country AS DOUBLE) END AS share
FROM revenue LEFT JOIN ref_produits ON id = produit_id
WINDOW country AS (PARTITION BY pays)
QUALIFY row_no <= 5
