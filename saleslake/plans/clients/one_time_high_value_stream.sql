SELECT client_id, client_nom, pays, segment, timestamp_event, montant
FROM {client_sales}
QUALIFY count(*) OVER (PARTITION BY client_id) = 1 AND montant > 500
