-- uses: polls
SELECT
    oid, contract_name, number, "timestamp",
    CASE
        WHEN status = 'CLOSED' THEN 'closed'
        WHEN available_bikes = 0 THEN 'empty'
        WHEN available_bike_stands = 0 THEN 'full'
        ELSE 'ok'
    END AS state
FROM polls
