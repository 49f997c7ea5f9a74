SELECT
    written.version_id, modified_at,
    min(scanned_at) AS first_scanned_at,
    min(scanned_at) IS NULL AS overdue
FROM lake_objects AS written
LEFT JOIN scan_ledger AS scan
    ON scan.version_id = written.version_id
    AND scanned_at BETWEEN modified_at AND modified_at + INTERVAL 24 HOUR
WHERE lake_zone = 'raw' AND NOT is_delete_marker
GROUP BY ALL
