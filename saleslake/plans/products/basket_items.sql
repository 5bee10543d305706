-- One row per basket and product in it.
SELECT DISTINCT client_id, window_start, produit_id FROM {client_sales} WHERE produit_id IS NOT NULL
