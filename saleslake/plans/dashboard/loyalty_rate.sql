-- Whole-number arithmetic rounds half up exactly.
SELECT *, ((20000 * nb_fenetres_fideles + nb_fenetres) // (2 * nb_fenetres)) / 100 AS taux_fidelite_pct
FROM (SELECT segment, count(*) AS nb_fenetres, count(*) FILTER (est_client_fidele) AS nb_fenetres_fideles
      FROM {silver_rebuild} GROUP BY ALL)
