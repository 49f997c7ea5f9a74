-- Every stored version, and whether it is its object's latest.
SELECT
    *,
    row_number() OVER (
        PARTITION BY lake_zone, object_path ORDER BY modified_at DESC, version_id DESC
    ) = 1 AS is_latest,
    regexp_full_match(
        object_path, 'filings/ingest_year=[0-9]{4}/ingest_month=[0-9]{2}/[^/]+\.csv'
    ) AS is_data_file
FROM lake_objects
