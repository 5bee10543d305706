WITH seen AS (
    SELECT client_id AS id,
        last(client_nom ORDER BY timestamp_event, date_ingestion, client_nom)
            FILTER (trim(client_nom, ' ') <> '') AS nom,
        last(pays ORDER BY timestamp_event, date_ingestion, pays) FILTER (trim(pays, ' ') <> '') AS pays,
        last(segment ORDER BY timestamp_event, date_ingestion, segment) FILTER (trim(segment, ' ') <> '') AS segment
    FROM {client_sales} GROUP BY client_id)
SELECT id, coalesce(s.nom, c.nom) AS nom, coalesce(s.pays, c.pays) AS pays, coalesce(s.segment, c.segment) AS segment,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN coalesce(s.nom, c.nom) <> c.nom OR coalesce(s.pays, c.pays) IS DISTINCT FROM c.pays
              OR coalesce(s.segment, c.segment) IS DISTINCT FROM c.segment THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ref_clients c FULL JOIN seen s USING (id)
WHERE c.id IS NOT NULL OR s.nom IS NOT NULL
