-- The filer ids in the relation "texts" (text_id, text, column_name), found from token offsets.
WITH tokenised AS (
    SELECT text_id, regexp_extract_all(text, '[A-Za-z0-9_]+|[^A-Za-z0-9_]+') AS tokens FROM texts
),
tokens AS (
    SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised
),
numbers AS (
    SELECT *, (sum(length(token)) OVER (PARTITION BY text_id ORDER BY place))::INT AS token_end
    FROM tokens
    QUALIFY regexp_full_match(token, '[0-9]{1,10}')
),
folded AS (
    SELECT
        text_id,
        translate(text, 'ACDEIKLNRTXY', 'acdeiklnrtxy') AS text,
        translate(column_name, 'ACDEIKLNRTXY', 'acdeiklnrtxy') AS column_name
    FROM texts
)
SELECT text_id, (token_end - length(token) + 1)::INT AS match_start, token AS matched_text
FROM numbers JOIN folded USING (text_id)
WHERE regexp_matches(column_name, 'cik|central index key')
    OR regexp_matches(
        text[greatest(token_end - 70, 1):token_end], '(?s)(cik|central index key).{1,50}$'
    )
