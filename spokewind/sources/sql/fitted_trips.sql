-- uses: pairs, station_distances
WITH RECURSIVE flows AS (
    SELECT contract_name, number, sum(pickups) AS pickups, sum("returns") AS "returns" FROM pairs GROUP BY ALL
),
fitted AS (
    SELECT
        0 AS step, d.contract_name, d.number AS origin_number, d.other_number AS destination_number,
        a.pickups, b."returns", exp(-distance_m / 1000) AS trips
    FROM station_distances d
    JOIN flows a ON a.contract_name = d.contract_name AND a.number = d.number
    JOIN flows b ON b.contract_name = d.contract_name AND b.number = d.other_number
    WHERE distance_m <= 2000 AND a.pickups > 0 AND b."returns" > 0
    UNION ALL
    SELECT
        step + 1, contract_name, origin_number, destination_number, pickups, "returns",
        trips * if(
            step % 2 = 0,
            pickups / sum(trips) OVER (PARTITION BY contract_name, origin_number),
            "returns" / sum(trips) OVER (PARTITION BY contract_name, destination_number)
        )
    FROM fitted
    WHERE step < 20
)
SELECT contract_name, origin_number, destination_number, trips FROM fitted WHERE step = 20
