-- uses: reports, entries
SELECT
    numer_sta, "date",
    coalesce(report_count, 0) AS report_count,
    coalesce(file_count, 0) AS file_count,
    coalesce(entry_count, 0) AS entry_count
FROM (SELECT numer_sta, DATE '2016-08-01' + CAST(unnest(range(92)) AS int) AS "date" FROM weather_sites)
LEFT JOIN (
    SELECT numer_sta, "date", count(*) AS report_count, count(DISTINCT file_name) AS file_count
    FROM reports GROUP BY ALL
) USING (numer_sta, "date")
LEFT JOIN (SELECT numer_sta, "date", count(*) AS entry_count FROM entries GROUP BY ALL) USING (numer_sta, "date")
