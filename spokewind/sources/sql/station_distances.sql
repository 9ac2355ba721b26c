-- uses: stations
SELECT
    a.contract_name, a.number, b.number AS other_number,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))) AS distance_m
FROM stations a
JOIN stations b ON a.contract_name = b.contract_name AND a.number <> b.number
