WITH sales AS (
    SELECT *, client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM ref_clients) AS is_erased FROM {timed_sales}),
anonymous AS (
    SELECT * REPLACE (if(is_erased, NULL, client_id) AS client_id, if(is_erased, NULL, client_nom) AS client_nom)
    FROM sales)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, client_id, client_nom, pays, segment,
       CAST(sum(quantite) AS BIGINT) AS total_quantite, sum(montant) AS total_depense, count(*) AS nb_achats,
       avg(montant) AS panier_moyen, count(*) >= 2 AS est_client_fidele, count(*) FILTER (is_erased) AS nb_erased
FROM anonymous
GROUP BY ALL
