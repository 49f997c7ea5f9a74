SELECT
    object_path,
    NOT is_data_file AS misplaced,
    greatest(count(*) FILTER (NOT is_delete_marker) - 1, 0) AS n_overwrites,
    count(*) FILTER (is_delete_marker) AS n_deletes,
    bool_or(is_latest AND NOT is_delete_marker) AS is_live
FROM ${versions}
WHERE lake_zone = 'raw'
GROUP BY object_path, is_data_file
HAVING misplaced OR n_overwrites > 0 OR n_deletes > 0
