-- uses: station_distances
WITH RECURSIVE links AS (
    SELECT * FROM station_distances WHERE distance_m <= 500
),
best (contract_name, number, walk_m, hops) USING KEY (contract_name, number) AS (
    SELECT contract_name, number, CAST(0 AS double), 0 FROM stations WHERE banking
    UNION ALL
    SELECT contract_name, number, least(offer.walk_m, known.walk_m), least(offer.hops, known.hops)
    FROM (
        SELECT
            contract_name, other_number AS number,
            min(walk_m + distance_m) AS walk_m, min(hops + 1) AS hops
        FROM best
        JOIN links USING (contract_name, number)
        GROUP BY contract_name, other_number
    ) AS offer
    LEFT JOIN recurring.best AS known USING (contract_name, number)
    WHERE known.hops IS NULL OR offer.walk_m < known.walk_m OR offer.hops < known.hops
)
SELECT contract_name, number, walk_m, hops
FROM stations
LEFT JOIN best USING (contract_name, number)
