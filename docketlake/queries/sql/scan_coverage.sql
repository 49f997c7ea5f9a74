SELECT
    lake_zone,
    count(*) AS n_objects,
    count(*) FILTER (scanned) AS n_scanned,
    coalesce(sum(size_bytes) FILTER (NOT scanned), 0)::BIGINT AS unscanned_bytes,
    min(modified_at) FILTER (NOT scanned) AS waiting_since
FROM (SELECT *, version_id IN (SELECT version_id FROM scan_ledger) AS scanned FROM ${live})
GROUP BY lake_zone
