-- Grows frequent sets one product at a time, in ascending order of id.
WITH RECURSIVE items AS (SELECT * FROM {basket_items}),
total AS (SELECT count(DISTINCT (client_id, window_start)) FROM items),
found AS (
    SELECT client_id, window_start, [produit_id] AS ids, count(*) OVER (PARTITION BY produit_id) AS nb_baskets
    FROM items
    UNION ALL
    SELECT client_id, window_start, list_append(ids, produit_id), count(*) OVER (PARTITION BY ids, produit_id)
    FROM found JOIN items USING (client_id, window_start)
    WHERE produit_id > ids[-1] AND nb_baskets >= 3 AND 2000 * nb_baskets >= (FROM total))
SELECT DISTINCT array_to_string(ids, ',') AS produit_ids, CAST(len(ids) AS INT) AS set_size, nb_baskets,
       nb_baskets / (FROM total) AS support
FROM found
WHERE len(ids) >= 2 AND nb_baskets >= 3 AND 2000 * nb_baskets >= (FROM total)
