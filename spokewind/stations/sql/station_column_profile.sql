WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT CAST(COLUMNS(*) AS varchar)
        FROM (SELECT * REPLACE (if(lat = 0, 0, lat) AS lat, if(lng = 0, 0, lng) AS lng) FROM station_snapshots)
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM station_snapshots) AS row_count,
    (SELECT count(*) FROM station_snapshots) - CAST(coalesce(sum(n), 0) AS bigint) AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n), 0) AS top_count,
    CASE WHEN column_type = 'VARCHAR' THEN first(value ORDER BY n DESC, value) END AS top_text
FROM (DESCRIBE SELECT * FROM station_snapshots)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, column_type
