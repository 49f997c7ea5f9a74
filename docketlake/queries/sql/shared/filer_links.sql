-- Every ordered pair of filers that share a filing.
WITH claims AS (
    SELECT DISTINCT accession_number, filer_id FROM ${valid}
    WHERE filer_id > 0 AND accession_number NOT LIKE '0000000000%'
)
SELECT DISTINCT one.filer_id, other.filer_id AS neighbour
FROM claims AS one JOIN claims AS other USING (accession_number)
WHERE one.filer_id <> other.filer_id
