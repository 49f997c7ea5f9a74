SELECT
    flagged.lake_zone, flagged.object_path, finding_type,
    count(DISTINCT finding_id) AS n_findings,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    CASE
        WHEN bool_or(severity = 'High') THEN 'High'
        WHEN bool_or(severity = 'Medium') THEN 'Medium'
        WHEN bool_or(severity = 'Low') THEN 'Low'
    END AS top_severity,
    CASE
        WHEN count(live.version_id) = 0 THEN 'deleted'
        WHEN bool_or(flagged.is_latest) THEN 'current'
        ELSE 'superseded'
    END AS status
FROM findings
JOIN ${versions} AS flagged USING (version_id)
LEFT JOIN ${live} AS live
    ON live.lake_zone = flagged.lake_zone AND live.object_path = flagged.object_path
GROUP BY 1, 2, 3
