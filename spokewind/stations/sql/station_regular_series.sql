-- uses: readings
SELECT
    contract_name, number, mark, available_bikes, bike_stands,
    (epoch_us(mark) - epoch_us("timestamp")) / 1e6 AS age_seconds
FROM (
    SELECT *, date_trunc('hour', "timestamp") + INTERVAL 30 MINUTE * unnest(range(6)) AS mark
    FROM readings
)
WHERE mark BETWEEN "timestamp" AND "timestamp" + INTERVAL 90 MINUTE
QUALIFY row_number() OVER (PARTITION BY contract_name, number, mark ORDER BY "timestamp" DESC, oid DESC) = 1
