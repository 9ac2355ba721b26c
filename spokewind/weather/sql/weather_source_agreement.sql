-- uses: last_reports, final_entries
SELECT
    numer_sta, CAST(date_trunc('month', "date") AS date) AS month_start,
    count(*) AS day_count,
    avg(abs(tempMax - high)) AS high_error,
    avg(abs(tempMin - low)) AS low_error,
    max(greatest(abs(tempMax - high), abs(tempMin - low))) AS worst_error
FROM (SELECT numer_sta, "date", max(temperature) AS high, min(temperature) AS low FROM last_reports GROUP BY ALL)
JOIN final_entries USING (numer_sta, "date")
WHERE high IS NOT NULL AND tempMax IS NOT NULL AND tempMin IS NOT NULL
GROUP BY ALL
