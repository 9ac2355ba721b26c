-- uses: polls
SELECT oid, contract_name, number, "timestamp", status, lag("timestamp") OVER station AS previous_time
FROM polls
WHERE status IN ('OPEN', 'CLOSED')
WINDOW station AS (PARTITION BY contract_name, number ORDER BY "timestamp", oid)
QUALIFY status <> lag(status) OVER station
