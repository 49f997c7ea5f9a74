WITH registry AS (
    SELECT try_cast(cik AS BIGINT) AS filer_id, first(company ORDER BY company_ord) AS company
    FROM filers
    WHERE regexp_full_match(cik, '[0-9]{1,10}')
    GROUP BY ALL
)
SELECT
    filer_id, lake_zone, company, count(DISTINCT version_id) AS n_objects, count(*) AS occurrences
FROM ${content_matches}
JOIN ${live} USING (version_id)
JOIN registry ON filer_id = try_cast(matched_text AS BIGINT)
WHERE lake_zone <> 'raw'
GROUP BY ALL
