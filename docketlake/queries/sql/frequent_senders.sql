SELECT left(accession_number, 10) AS sender, count(*) AS approx_rows
FROM filings
WHERE regexp_matches(accession_number, '^[0-9]{10}')
GROUP BY sender
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
