SELECT report, CAST(row_no AS INT) AS row_no, pays, segment, client_nom, window_start, ca_total, ca_horaire,
       ventes_horaire, nb_fenetres, nb_fenetres_fideles, taux_fidelite_pct, max_vente, total_achats, total_ventes,
       panier_moyen
FROM (
    SELECT 'top_revenue' AS report, * FROM {top_revenue}
    UNION ALL BY NAME
    SELECT 'revenue_trend' AS report, row_number() OVER (ORDER BY window_start) AS row_no, * FROM {revenue_trend}
    UNION ALL BY NAME
    SELECT 'loyalty_rate' AS report,
           row_number() OVER (ORDER BY taux_fidelite_pct DESC, segment NULLS LAST) AS row_no, *
    FROM {loyalty_rate}
    UNION ALL BY NAME
    SELECT 'one_time_high_value' AS report, * FROM {one_time_high_value}
    UNION ALL BY NAME
    SELECT 'global_stats' AS report, 1 AS row_no, * FROM {global_stats})
