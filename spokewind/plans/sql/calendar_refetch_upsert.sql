-- uses: page_days
SELECT numer_sta, "date", weather, tempMax, tempMin, precipitation, page_id
FROM page_days
WHERE complete
QUALIFY rank() OVER (PARTITION BY numer_sta, month_start ORDER BY fetched_at DESC, page_id DESC) = 1
