SELECT CAST(grouping(pays, segment, categorie) AS INT) AS rolled_up, pays, segment, categorie, count(*) AS nb_achats,
       count(DISTINCT client_id) AS nb_clients, CAST(sum(quantite) AS BIGINT) AS total_quantite,
       sum(montant) AS ca_total, avg(montant) AS montant_moyen
FROM {timed_sales}
GROUP BY CUBE (pays, segment, categorie)
HAVING count(*) > 0
