SELECT CAST(row_number() OVER (ORDER BY montant DESC, client_nom NULLS LAST, pays NULLS LAST) AS INT) AS row_no,
       client_nom, pays, montant AS max_vente, total_achats
FROM (SELECT *, count(*) OVER (PARTITION BY client_nom, pays) AS total_achats FROM {timed_sales})
WHERE total_achats = 1 AND montant > 500
QUALIFY row_no <= 5
