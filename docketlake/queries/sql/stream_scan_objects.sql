SELECT version_id, lake_zone, object_path, count(*) AS occurrences
FROM ${content_matches} JOIN lake_objects USING (version_id)
WHERE NOT is_delete_marker
GROUP BY ALL
