-- uses: file_days, page_days
SELECT
    file_name, "date", avg_ff, avg_temperature, avg_humidite,
    coalesce(weather, '') AS weather, tempMax, tempMin, precipitation
FROM file_days
JOIN (
    SELECT *
    FROM page_days
    WHERE numer_sta = '07149' AND row_count = day_count
    QUALIFY rank() OVER (PARTITION BY month_start ORDER BY fetched_at DESC, page_id DESC) = 1
) USING ("date")
WHERE "date" >= '2016-08-01' AND "date" < '2016-11-01'
