-- uses: readings
SELECT *, max(docked_bikes) OVER (PARTITION BY contract_name, CAST(hour_start AS date)) - docked_bikes AS bikes_out
FROM (
    SELECT
        contract_name, hour_start,
        count(*) AS station_count,
        CAST(sum(available_bikes) AS bigint) AS docked_bikes,
        CAST(sum(bike_stands) AS bigint) AS total_stands
    FROM (
        SELECT *, date_trunc('hour', "timestamp") AS hour_start
        FROM readings
        QUALIFY row_number() OVER (PARTITION BY contract_name, number, hour_start ORDER BY "timestamp" DESC, oid DESC) = 1
    )
    GROUP BY ALL
)
