WITH names AS (
    SELECT filer_id, filed_on, last(company ORDER BY fetched_at, record_id) AS company
    FROM ${valid}
    WHERE filer_id > 0
    GROUP BY ALL
),
changes AS (
    SELECT * FROM names
    QUALIFY company IS DISTINCT FROM lag(company) OVER (PARTITION BY filer_id ORDER BY filed_on)
)
SELECT
    filer_id,
    filed_on AS valid_from,
    lead(filed_on) OVER (PARTITION BY filer_id ORDER BY filed_on) AS valid_to,
    company
FROM changes
