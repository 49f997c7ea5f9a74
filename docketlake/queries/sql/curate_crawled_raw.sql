WITH chosen AS (SELECT * FROM ${dated_raw_records} WHERE filed_on IS NOT NULL)
SELECT * EXCLUDE (record_id) FROM ${curation_of_chosen}
