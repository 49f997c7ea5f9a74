SELECT
    date_trunc('hour', created_at) AS hour_start,
    lake_zone,
    count(*) AS n_findings,
    count(*) FILTER (severity = 'High') AS n_high
FROM (SELECT DISTINCT * FROM findings)
WHERE severity IS DISTINCT FROM 'Low'
    AND (lake_zone = 'curated' AND finding_type = 'Policy:IAMUser/S3BucketPublicAccessDisabled')
        IS NOT TRUE
GROUP BY ALL
