-- uses: pairs, contract_sites, site_days, final_entries
SELECT
    contract_name, "date", pair_count, pickups, numer_sta,
    avg_ff, avg_temperature, avg_humidite, weather, tempMax, tempMin, precipitation
FROM (
    SELECT contract_name, "date", count(*) AS pair_count, CAST(sum(pickups) AS bigint) AS pickups
    FROM pairs GROUP BY ALL
)
LEFT JOIN contract_sites USING (contract_name)
LEFT JOIN site_days USING (numer_sta, "date")
LEFT JOIN final_entries USING (numer_sta, "date")
