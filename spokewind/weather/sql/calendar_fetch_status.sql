-- uses: page_lists
SELECT
    numer_sta, month_start,
    count(page_id) AS fetch_count,
    max(fetched_at) AS last_fetched,
    CASE
        WHEN count(page_id) = 0 THEN 'missing'
        WHEN NOT bool_or(complete) THEN 'broken'
        WHEN NOT bool_or(complete AND CAST(fetched_at AS date) > last_day(month_start)) THEN 'early'
        ELSE 'done'
    END AS status
FROM (
    SELECT numer_sta, unnest([DATE '2016-08-01', DATE '2016-09-01', DATE '2016-10-01']) AS month_start
    FROM weather_sites
)
LEFT JOIN page_lists USING (numer_sta, month_start)
GROUP BY numer_sta, month_start
