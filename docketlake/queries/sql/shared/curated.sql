-- The rows of the curated table, each with the id of its record.
WITH chosen AS (
    SELECT * FROM ${dated}
    WHERE company IS NOT NULL AND filed_on IS NOT NULL AND length(filing_date) = 10
)
SELECT * FROM ${curation_of_chosen}
