-- uses: stations
WITH nearest AS (
    SELECT
        contract_name, number, numer_sta,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
        ))) AS distance_m
    FROM stations a
    JOIN weather_sites b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE abs(b.lat) <= 90 AND abs(b.lng) <= 180 AND (b.lat <> 0 OR b.lng <> 0) AND distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY contract_name, number ORDER BY distance_m, numer_sta) = 1
)
SELECT contract_name, number, numer_sta, distance_m
FROM stations
LEFT JOIN nearest USING (contract_name, number)
