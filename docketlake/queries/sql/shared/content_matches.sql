-- The filer ids in the content of every stored version, read as plain text.
WITH texts AS (
    SELECT version_id AS text_id, content_text AS text, '' AS column_name FROM lake_objects
)
SELECT text_id AS version_id, match_start, matched_text FROM ${matches_in_texts}
