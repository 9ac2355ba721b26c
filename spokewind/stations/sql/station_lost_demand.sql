-- uses: pairs
WITH slots AS (
    SELECT
        contract_name, number,
        sum(hours * ((previous_bikes = 0)::int + (available_bikes = 0)::int) / 2) AS empty_hours,
        sum(pickups) AS pickups,
        sum(pickups) FILTER (stocked) / nullif(sum(hours) FILTER (stocked), 0) AS rate
    FROM (
        SELECT
            *,
            date_diff('microsecond', previous_time, "timestamp") / 3600e6 AS hours,
            previous_bikes > 0 AND available_bikes > 0 AND hours >= 0.1 AS stocked
        FROM pairs
    )
    GROUP BY contract_name, number, weekend, hour("timestamp")
)
SELECT
    contract_name, number,
    CAST(sum(pickups) AS bigint) AS pickups,
    sum(empty_hours) AS empty_hours,
    coalesce(sum(empty_hours) FILTER (rate IS NULL), 0) AS unrated_hours,
    coalesce(sum(empty_hours * rate), 0) AS lost_pickups
FROM slots
GROUP BY ALL
