-- uses: readings
SELECT
    *,
    available_bikes - previous_bikes AS change,
    greatest(previous_bikes - available_bikes, 0) AS pickups,
    greatest(available_bikes - previous_bikes, 0) AS "returns"
FROM (
    SELECT
        *,
        lag("timestamp") OVER station AS previous_time,
        lag(available_bikes) OVER station AS previous_bikes,
        lag(bike_stands) OVER station AS previous_stands
    FROM readings
    WINDOW station AS (PARTITION BY contract_name, number ORDER BY "timestamp", oid)
)
WHERE "timestamp" <= previous_time + INTERVAL 90 MINUTE
