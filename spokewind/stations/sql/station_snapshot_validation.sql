-- uses: timed_snapshots
SELECT oid, rule, count(*) AS copies
FROM (
    SELECT oid, unnest([
        CASE WHEN "timestamp" IS NULL THEN 'bad_time' END,
        CASE WHEN contract_name IS NULL OR number IS NULL THEN 'no_station' END,
        CASE WHEN company IS NULL THEN 'no_company' END,
        CASE WHEN NOT placed THEN 'bad_position' END,
        CASE WHEN status IS NULL OR status NOT IN ('OPEN', 'CLOSED') THEN 'bad_status' END,
        CASE WHEN bike_stands IS NULL OR available_bikes IS NULL OR available_bike_stands IS NULL
            OR bike_stands <= 0 OR available_bikes < 0 OR available_bike_stands < 0
            OR bike_stands < CAST(available_bikes AS hugeint) + available_bike_stands
            THEN 'bad_counts' END
    ]) AS rule
    FROM timed_snapshots
)
WHERE rule IS NOT NULL
GROUP BY ALL
