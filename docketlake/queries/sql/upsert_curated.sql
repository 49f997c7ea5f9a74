WITH chosen AS (SELECT * FROM ${valid} WHERE from_last = 1)
SELECT * EXCLUDE (record_id) FROM ${curation_of_chosen}
