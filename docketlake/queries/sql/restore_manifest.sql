WITH back_then AS (
    SELECT * FROM lake_objects
    WHERE modified_at <= (SELECT max(modified_at) FROM lake_objects) - INTERVAL 840 HOUR
    QUALIFY NOT is_delete_marker AND row_number() OVER (
        PARTITION BY lake_zone, object_path ORDER BY modified_at DESC, version_id DESC
    ) = 1
)
SELECT
    lake_zone, object_path,
    CASE
        WHEN back_then.version_id IS NULL THEN 'remove'
        WHEN present.version_id IS NULL THEN 'undelete'
        ELSE 'revert'
    END AS restore_action,
    back_then.version_id AS target_version_id,
    present.version_id AS current_version_id,
    back_then.size_bytes
FROM back_then FULL JOIN ${live} AS present USING (lake_zone, object_path)
WHERE lake_zone IN ('raw', 'curated', 'refined')
    AND back_then.version_id IS DISTINCT FROM present.version_id
