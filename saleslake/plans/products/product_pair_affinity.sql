WITH items AS (SELECT *, count(*) OVER (PARTITION BY produit_id) AS baskets FROM {basket_items}),
pairs AS (
    SELECT a.produit_id AS produit_a, b.produit_id AS produit_b, count(*) AS nb_both,
           a.baskets AS nb_a, b.baskets AS nb_b
    FROM items a JOIN items b USING (client_id, window_start)
    WHERE a.produit_id < b.produit_id GROUP BY ALL)
SELECT *, nb_both / nb_a AS confidence_a_b, nb_both / nb_b AS confidence_b_a,
       nb_both * (SELECT count(DISTINCT (client_id, window_start)) FROM items) / (nb_a * nb_b) AS lift
FROM pairs
WHERE nb_both >= 3
