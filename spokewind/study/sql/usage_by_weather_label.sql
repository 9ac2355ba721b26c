-- uses: pairs, contract_sites, final_entries
SELECT
    contract_name, weekend, weather,
    count(DISTINCT "date") AS day_count,
    count(*) AS pair_count,
    avg(pickups) AS pickups_per_pair,
    avg(pickups) / nullif(min(usual), 0) AS relative_use
FROM (
    SELECT contract_name, weekend, weather, "date", pickups, avg(pickups) OVER (PARTITION BY contract_name, weekend) AS usual
    FROM pairs
    JOIN contract_sites USING (contract_name)
    JOIN final_entries USING (numer_sta, "date")
    WHERE weather <> ''
)
GROUP BY ALL
