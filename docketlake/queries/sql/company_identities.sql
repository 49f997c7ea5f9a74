WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT company, filer_id FROM ${valid} WHERE filer_id > 0 AND trim(company, ' ') <> ''
),
reach AS (
    SELECT company AS origin, company, filer_id FROM ties
    UNION
    SELECT origin, next.company, next.filer_id
    FROM reach
    JOIN ties AS same_filer USING (filer_id)
    JOIN ties AS next ON next.company = same_filer.company
)
SELECT
    origin AS company,
    min(filer_id) AS identity_id,
    count(DISTINCT filer_id) AS n_filers,
    count(DISTINCT reach.company) AS n_names
FROM reach
GROUP BY origin
