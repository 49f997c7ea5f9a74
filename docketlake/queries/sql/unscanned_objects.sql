WITH scanned AS (
    SELECT DISTINCT lake_zone, object_path, 'changed' AS reason
    FROM lake_objects SEMI JOIN scan_ledger USING (version_id)
)
SELECT lake_zone, object_path, version_id, size_bytes, coalesce(reason, 'new') AS reason
FROM ${live}
ANTI JOIN scan_ledger USING (version_id)
LEFT JOIN scanned USING (lake_zone, object_path)
