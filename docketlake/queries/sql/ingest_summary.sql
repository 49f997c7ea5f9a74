SELECT
    count(*) AS fetched,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'saved') AS saved
FROM ${ingested}
