-- uses: polls
SELECT *
FROM polls
WHERE placed
QUALIFY row_number() OVER (PARTITION BY contract_name, number ORDER BY "timestamp" DESC, oid DESC) = 1
