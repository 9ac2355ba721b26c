-- uses: site_days, page_days
SELECT
    numer_sta, "date", avg_ff, avg_temperature, avg_humidite,
    coalesce(weather, '') AS weather, tempMax, tempMin, precipitation
FROM page_days
JOIN site_days USING (numer_sta, "date")
