-- uses: fitted_trips
WITH recorded AS (
    SELECT contract_name, origin_number, destination_number, count(*) AS ridden
    FROM (SELECT DISTINCT * FROM station_trips)
    WHERE contract_name IS NOT NULL AND started_at IS NOT NULL AND origin_number <> destination_number
    GROUP BY ALL
),
shares AS (
    SELECT *, ridden / sum(ridden) OVER origin AS ridden_share, trips / sum(trips) OVER origin AS fitted_share
    FROM recorded FULL JOIN fitted_trips USING (contract_name, origin_number, destination_number)
    WINDOW origin AS (PARTITION BY contract_name, origin_number)
)
SELECT
    contract_name, origin_number,
    CAST(sum(ridden) AS bigint) AS recorded_trips,
    coalesce(sum(trips), 0) AS estimated_trips,
    coalesce(sum(ridden_share) FILTER (trips IS NOT NULL), 0) AS covered_share,
    sum(least(coalesce(ridden_share, 0), fitted_share)) FILTER (trips IS NOT NULL) AS overlap
FROM shares
GROUP BY ALL
HAVING sum(ridden) > 0
