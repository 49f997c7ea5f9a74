-- The cells of each record of the live raw CSV objects. The header is record 0.
WITH tokenised AS (
    SELECT
        version_id, object_path, is_data_file,
        regexp_extract_all(content_text || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
    FROM ${live}
    WHERE lake_zone = 'raw' AND object_path LIKE '%.csv'
),
tokens AS (
    SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenised
),
cells AS (
    SELECT
        *,
        regexp_replace(token, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (suffix(token, chr(10))) OVER (
            PARTITION BY version_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
),
lines AS (
    SELECT
        version_id, object_path, is_data_file, line,
        list(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) ORDER BY place) AS cells
    FROM cells
    GROUP BY ALL
    HAVING count(*) > 1 OR max(cell) <> ''
)
SELECT *, (row_number() OVER file - 1)::INT AS record_no, first(cells) OVER file AS header
FROM lines
WINDOW file AS (PARTITION BY version_id ORDER BY line)
