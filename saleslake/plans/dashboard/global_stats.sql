SELECT count(*) AS nb_fenetres, CAST(sum(nb_achats) AS BIGINT) AS total_ventes,
       CAST(round(sum(CAST(total_depense AS DECIMAL(30, 8))), 2) AS DOUBLE) AS ca_total,
       CAST(round(CAST(avg(panier_moyen) AS DECIMAL(30, 8)), 2) AS DOUBLE) AS panier_moyen
FROM {silver_rebuild}
