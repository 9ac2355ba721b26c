-- uses: pairs
SELECT
    oid, contract_name, number, previous_time AS from_time, "timestamp" AS to_time,
    previous_bikes AS bikes_before, change, if(change > 0, 'delivery', 'removal') AS kind
FROM pairs
WHERE abs(change) >= 8 AND 5 * CAST(abs(change) AS hugeint) >= 2 * CAST(bike_stands AS hugeint)
