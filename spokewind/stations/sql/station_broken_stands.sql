-- uses: readings
WITH days AS (
    SELECT
        contract_name, number, "date",
        min(bike_stands - available_bikes - available_bike_stands) AS broken_stands
    FROM readings
    WHERE available_bike_stands BETWEEN 0 AND bike_stands - available_bikes
    GROUP BY ALL
),
spells AS (
    SELECT
        *,
        count(*) FILTER (broken_stands = 0)
            OVER (PARTITION BY contract_name, number ORDER BY "date") AS sound_days_before
    FROM days
)
SELECT
    contract_name, number, "date", broken_stands,
    min("date") OVER (PARTITION BY contract_name, number, sound_days_before) AS since
FROM spells
WHERE broken_stands > 0
