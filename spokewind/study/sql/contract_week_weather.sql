-- uses: timed_snapshots, site_days, final_entries
SELECT DISTINCT
    oid, number, "timestamp", "date", day_dig, status, available_bikes,
    avg_ff, avg_temperature, avg_humidite, weather, tempMax, tempMin, precipitation
FROM (SELECT *, '07149' AS numer_sta FROM timed_snapshots)
LEFT JOIN site_days USING (numer_sta, "date")
LEFT JOIN final_entries USING (numer_sta, "date")
WHERE contract_name = 'Paris' AND "date" > '2016-08-23' AND "date" < '2016-08-31'
