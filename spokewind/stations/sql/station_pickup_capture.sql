-- uses: pairs
SELECT
    contract_name, number, "date", recorded_pickups,
    coalesce(pair_count, 0) AS pair_count,
    coalesce(pickups, 0) AS inferred_pickups,
    inferred_pickups / recorded_pickups AS captured_share
FROM (
    SELECT contract_name, origin_number AS number, CAST(started_at AS date) AS "date", count(*) AS recorded_pickups
    FROM (SELECT DISTINCT * FROM station_trips)
    WHERE contract_name IS NOT NULL AND origin_number IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT contract_name, number, "date", count(*) AS pair_count, CAST(sum(pickups) AS bigint) AS pickups
    FROM pairs GROUP BY ALL
) USING (contract_name, number, "date")
