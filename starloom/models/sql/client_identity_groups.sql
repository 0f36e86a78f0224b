WITH RECURSIVE contacts AS (
    SELECT id_client, lower(strip(email)) AS contact FROM client_cells
    WHERE regexp_full_match(contact, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
    UNION
    SELECT id_client, regexp_replace(telephone, '[^0-9]', '', 'g') AS contact FROM client_cells WHERE contact <> ''
), hubs AS (
    SELECT id_client, min(id_client) OVER (PARTITION BY contact) AS hub FROM contacts WHERE id_client IS NOT NULL
), links(one, other) AS (
    SELECT id_client, hub FROM hubs UNION SELECT hub, id_client FROM hubs
), reach(origin, id_client) AS (
    SELECT DISTINCT id_client, id_client FROM client_cells WHERE id_client IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN links ON one = id_client AND other > origin
)
SELECT id_client, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id_client
