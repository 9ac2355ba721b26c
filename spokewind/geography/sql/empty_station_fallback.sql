-- uses: readings
WITH hourly AS (
    SELECT contract_name, number, date_trunc('hour', "timestamp") AS hour_start, available_bikes, lat, lng
    FROM readings
    WHERE placed
    QUALIFY row_number() OVER (PARTITION BY contract_name, number, hour_start ORDER BY "timestamp" DESC, oid DESC) = 1
),
nearest AS (
    SELECT
        contract_name, hour_start, a.number, b.number AS other_number, b.available_bikes AS other_bikes,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
        ))) AS distance_m
    FROM hourly a
    JOIN hourly b USING (contract_name, hour_start)
    WHERE a.available_bikes = 0 AND b.available_bikes > 0 AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY contract_name, hour_start, a.number ORDER BY distance_m, b.number) = 1
)
SELECT contract_name, number, hour_start, other_number, distance_m, other_bikes
FROM hourly
LEFT JOIN nearest USING (contract_name, number, hour_start)
WHERE available_bikes = 0
