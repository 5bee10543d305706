WITH old AS (
    SELECT window_start, client_id, client_nom, pays, segment, count(*) AS nb_achats, sum(montant) AS total_depense
    FROM {timed_sales} WHERE date_ingestion <= {latest_ingestion} - INTERVAL 7 DAY
    GROUP BY ALL)
SELECT n.window_start, n.client_id, n.client_nom, n.pays, n.segment,
       CASE WHEN o.nb_achats IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       o.nb_achats AS nb_achats_old, n.nb_achats AS nb_achats_new,
       o.total_depense AS total_depense_old, n.total_depense AS total_depense_new,
       n.window_end <= {latest_ingestion} - INTERVAL 7 DAY - INTERVAL 10 MINUTE AS restates_history
FROM {silver_rebuild} n LEFT JOIN old o
    ON (n.window_start, n.client_id, n.client_nom, n.pays, n.segment)
    IS NOT DISTINCT FROM (o.window_start, o.client_id, o.client_nom, o.pays, o.segment)
WHERE n.nb_achats IS DISTINCT FROM o.nb_achats
