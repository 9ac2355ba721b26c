-- uses: last_reports
WITH points AS (
    SELECT numer_sta, "timestamp", temperature FROM last_reports WHERE temperature IS NOT NULL
),
marks AS (
    SELECT
        numer_sta,
        unnest(generate_series(date_trunc('day', min("timestamp")), max("timestamp"), INTERVAL 3 HOUR)) AS mark
    FROM points
    GROUP BY numer_sta
)
SELECT
    numer_sta, mark,
    CASE origin
        WHEN 'observed' THEN low
        WHEN 'interpolated' THEN low + (high - low) * epoch(mark - since) / epoch(until - since)
    END AS temperature,
    origin
FROM (
    SELECT
        marks.numer_sta, mark, a."timestamp" AS since, b."timestamp" AS until,
        a.temperature AS low, b.temperature AS high,
        CASE WHEN since = mark THEN 'observed'
            WHEN until <= since + INTERVAL 12 HOUR THEN 'interpolated' ELSE 'missing' END AS origin
    FROM marks
    ASOF JOIN points a ON marks.numer_sta = a.numer_sta AND mark >= a."timestamp"
    ASOF JOIN points b ON marks.numer_sta = b.numer_sta AND mark <= b."timestamp"
)
