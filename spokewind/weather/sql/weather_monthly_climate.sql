-- uses: last_reports
WITH monthly AS (
    SELECT *, CAST(date_trunc('month', "date") AS date) AS month_start FROM last_reports
),
spells AS (
    SELECT numer_sta, month_start, count(*) AS days
    FROM (
        SELECT *, day("date") - row_number() OVER (PARTITION BY numer_sta, month_start ORDER BY "date") AS spell
        FROM (SELECT DISTINCT numer_sta, month_start, "date" FROM monthly WHERE rr3 > 0)
    )
    GROUP BY numer_sta, month_start, spell
)
SELECT
    numer_sta, month_start,
    count(DISTINCT "date") AS day_count,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    sum(rr3) FILTER (epoch_us("timestamp") % 10800000000 = 0) AS rain_mm,
    count(DISTINCT "date") FILTER (rr3 > 0) AS wet_days,
    coalesce(max(longest), 0) AS longest_wet_spell
FROM monthly
LEFT JOIN (SELECT numer_sta, month_start, max(days) AS longest FROM spells GROUP BY ALL) USING (numer_sta, month_start)
GROUP BY ALL
