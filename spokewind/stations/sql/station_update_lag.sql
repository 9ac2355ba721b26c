-- uses: polls
SELECT
    contract_name, number, "date",
    count(*) AS row_count,
    count(*) FILTER (lag < 0) AS future_count,
    count(DISTINCT update_time) AS update_count,
    max(update_time) AS latest_update,
    avg(lag) FILTER (lag >= 0) AS mean_lag_seconds,
    max(lag) FILTER (lag >= 0) AS max_lag_seconds
FROM (SELECT *, (epoch_us("timestamp") - epoch_us(update_time)) / 1e6 AS lag FROM polls)
WHERE update_time IS NOT NULL
GROUP BY ALL
