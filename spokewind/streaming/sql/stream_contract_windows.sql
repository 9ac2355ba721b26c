-- uses: readings
SELECT
    contract_name, window_start,
    count(*) AS reading_count,
    count(*) FILTER (available_bikes = 0) AS empty_count,
    avg(fill) AS mean_fill
FROM (SELECT *, date_trunc('hour', "timestamp") - INTERVAL 1 HOUR * unnest([0, 1]) AS window_start FROM readings)
GROUP BY ALL
