WITH RECURSIVE aliases AS (
    SELECT DISTINCT client_id, regexp_replace(trim(lower(client_nom), ' '), ' +', ' ', 'g') AS name,
           regexp_replace(trim(lower(pays), ' '), ' +', ' ', 'g') AS country
    FROM ventes_bronze WHERE client_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.client_id AS near, b.client_id AS far
    FROM aliases a JOIN aliases b USING (name, country) WHERE name <> '' AND country <> ''),
reached(client_id, other) AS (
    SELECT client_id, client_id FROM aliases
    UNION
    SELECT client_id, far FROM reached JOIN links ON near = other),
members AS (SELECT client_id, min(other) AS group_id FROM reached GROUP BY client_id),
totals AS (
    SELECT group_id, count(DISTINCT client_id) AS group_size, count(*) AS group_achats, sum(montant) AS group_depense
    FROM members JOIN ventes_bronze USING (client_id) GROUP BY group_id)
SELECT client_id, group_id, group_size, group_achats, group_depense FROM members JOIN totals USING (group_id)
