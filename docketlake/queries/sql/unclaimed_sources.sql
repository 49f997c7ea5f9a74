WITH listed AS ${sources}
SELECT 'document' AS source_kind, doc_name AS source_name, fetched_at
FROM submissions ANTI JOIN listed ON listed.source_name = doc_name AND page_ord = 0
UNION ALL
SELECT 'page', page_name, fetched_at
FROM history_pages ANTI JOIN listed ON listed.source_name = page_name AND page_ord > 0
