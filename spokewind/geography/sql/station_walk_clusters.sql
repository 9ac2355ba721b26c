-- uses: station_distances
WITH RECURSIVE links AS (
    SELECT * FROM station_distances WHERE distance_m <= 500
),
reach AS (
    SELECT contract_name, number, number AS reached FROM stations
    UNION
    SELECT reach.contract_name, reach.number, links.other_number
    FROM reach
    JOIN links ON links.contract_name = reach.contract_name AND links.number = reach.reached
)
SELECT
    reach.contract_name, reach.number,
    min(reached) AS cluster_number,
    count(*) AS cluster_size,
    CAST(coalesce(sum(bike_stands), 0) AS bigint) AS cluster_stands
FROM reach
JOIN stations ON stations.contract_name = reach.contract_name AND stations.number = reach.reached
GROUP BY ALL
