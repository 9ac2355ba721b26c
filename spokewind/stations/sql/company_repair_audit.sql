-- uses: timed_snapshots
SELECT
    company, repaired, contains(repaired, 'Ã') AS still_garbled,
    count(*) AS row_count, count(DISTINCT contract_name) AS contract_count
FROM timed_snapshots
WHERE company IS NOT NULL
GROUP BY ALL
