-- The latest version of each object that is not deleted.
SELECT * FROM ${versions} WHERE is_latest AND NOT is_delete_marker
