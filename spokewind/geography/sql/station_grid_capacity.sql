-- uses: stations
SELECT
    CAST(floor(lat * 100) AS int) AS cell_lat,
    CAST(floor(lng * 100) AS int) AS cell_lng,
    count(*) AS station_count,
    count(DISTINCT contract_name) AS contract_count,
    CAST(coalesce(sum(bike_stands), 0) AS bigint) AS total_stands,
    count(*) FILTER (banking) AS banking_count,
    count(*) FILTER (bonus) AS bonus_count
FROM stations
GROUP BY ALL
