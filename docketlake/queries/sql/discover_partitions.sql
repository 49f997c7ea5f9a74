WITH files AS (
    SELECT
        *,
        try_cast(regexp_extract(object_path, 'year=([0-9]+)', 1) AS INT) AS year,
        try_cast(regexp_extract(object_path, 'month=([0-9]+)', 1) AS INT) AS month
    FROM ${live}
    WHERE CASE lake_zone
        WHEN 'raw' THEN regexp_full_match(
            object_path, 'filings/ingest_year=[0-9]{4}/ingest_month=[0-9]{1,2}/[^/]+'
        )
        WHEN 'curated' THEN regexp_full_match(
            object_path, 'filings/year=[0-9]{4}/month=[0-9]{1,2}/[^/]+'
        )
    END
)
SELECT
    lake_zone, year, month,
    count(*) AS n_objects,
    sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
    max(modified_at) AS last_modified
FROM files
WHERE month BETWEEN 1 AND 12
GROUP BY ALL
