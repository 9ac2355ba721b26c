-- uses: page_lists
SELECT
    page_id, numer_sta, month_start, day_count,
    CAST(len(labels) AS int) AS label_count,
    CAST(len(highs) AS int) AS high_count,
    CAST(len(lows) AS int) AS low_count,
    CAST(len(rains) AS int) AS rain_count,
    complete
FROM page_lists
