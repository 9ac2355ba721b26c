-- uses: site_days, final_entries
SELECT
    numer_sta, "date", avg_ff, avg_temperature, avg_humidite, weather, tempMax, tempMin, precipitation,
    CASE WHEN line_no IS NULL THEN 'reports' WHEN report_count IS NULL THEN 'calendar' ELSE 'both' END AS sources
FROM site_days
FULL JOIN final_entries USING (numer_sta, "date")
