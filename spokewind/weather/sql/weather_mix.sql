-- uses: file_days, entries
SELECT "date", avg_ff, avg_temperature, avg_humidite, weather, tempMax, tempMin, precipitation
FROM file_days
JOIN entries USING ("date")
WHERE numer_sta = '07149'
