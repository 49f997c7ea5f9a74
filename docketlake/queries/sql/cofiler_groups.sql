WITH RECURSIVE links AS MATERIALIZED ${filer_links},
reach AS (
    SELECT filer_id, filer_id AS origin FROM ${valid} WHERE filer_id > 0
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (filer_id)
)
SELECT filer_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
