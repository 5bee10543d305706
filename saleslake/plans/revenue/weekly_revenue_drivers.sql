WITH sold AS (
    SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week, categorie, produit_id, sum(quantite) AS units,
           sum(montant) AS revenue, sum(montant) / sum(quantite) AS price
    FROM {timed_sales}
    WHERE produit_id IS NOT NULL AND montant IS NOT NULL AND quantite > 0
      AND sale_date <= CAST({latest_ingestion} AS DATE)
    GROUP BY ALL),
effects AS (
    SELECT coalesce(this.week, earlier.week + 7) AS week_start,
           coalesce(this.categorie, earlier.categorie) AS categorie,
           coalesce(sum(earlier.revenue), 0) AS ca_before, coalesce(sum(this.revenue), 0) AS ca_total,
           coalesce(sum((this.units - earlier.units) * earlier.price), 0) AS volume_effect,
           coalesce(sum((this.price - earlier.price) * this.units), 0) AS price_effect,
           coalesce(sum(this.revenue) FILTER (earlier.week IS NULL), 0) AS new_products_effect,
           coalesce(-sum(earlier.revenue) FILTER (this.week IS NULL), 0) AS lost_products_effect
    FROM sold AS this FULL JOIN sold AS earlier
      ON this.week = earlier.week + 7 AND this.produit_id = earlier.produit_id
     AND this.categorie IS NOT DISTINCT FROM earlier.categorie
    GROUP BY ALL)
SELECT * FROM effects WHERE CAST({latest_ingestion} AS DATE) - week_start BETWEEN 0 AND 27
