-- uses: last_reports
SELECT
    numer_sta,
    CAST(date_trunc('month', "date") AS date) AS month_start,
    count(*) AS report_count,
    count(*) FILTER (ff IS NULL OR temperature IS NULL OR humidite IS NULL) AS incomplete_count,
    count(*) FILTER (
        temperature NOT BETWEEN -90 AND 60 OR humidite NOT BETWEEN 0 AND 1 OR ff NOT BETWEEN 0 AND 75
    ) AS out_of_range_count,
    count(*) FILTER (
        (rr1 > 0 AND rr1 > least(rr3, rr6, rr12, rr24))
        OR (rr3 > 0 AND rr3 > least(rr6, rr12, rr24))
        OR (rr6 > 0 AND rr6 > least(rr12, rr24))
        OR (rr12 > 0 AND rr12 > rr24)
    ) AS rain_conflict_count,
    max(step) AS largest_step
FROM (
    SELECT
        *,
        CASE WHEN "timestamp" <= lag("timestamp") OVER site + INTERVAL 3 HOUR
            THEN abs(temperature - lag(temperature) OVER site) END AS step
    FROM last_reports
    WINDOW site AS (PARTITION BY numer_sta ORDER BY "timestamp")
)
GROUP BY ALL
