WITH aged AS (
    SELECT *, (max(modified_at) OVER ())::DATE - modified_at::DATE AS age FROM ${versions}
)
SELECT
    lake_zone,
    CASE
        WHEN NOT is_latest THEN 'noncurrent'
        WHEN lake_zone = 'raw' AND age >= 365 THEN 'archive'
        WHEN lake_zone = 'raw' AND age >= 90 THEN 'infrequent'
        WHEN lake_zone = 'results' AND age >= 30 THEN 'expired'
        WHEN lake_zone = 'backup' AND age >= 35 THEN 'expired'
        ELSE 'standard'
    END AS tier,
    count(*) AS n_versions,
    sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM aged
WHERE NOT is_delete_marker
GROUP BY ALL
