-- uses: readings
SELECT
    contract_name, number, day_dig, CAST(hour("timestamp") AS int) AS "hour", "day",
    count(*) AS reading_count,
    avg(available_bikes) AS mean_bikes,
    avg(fill) AS mean_fill,
    count(*) FILTER (available_bikes = 0) / count(*) AS empty_share,
    count(*) FILTER (available_bike_stands = 0) / count(*) AS full_share
FROM readings
GROUP BY ALL
