-- uses: formatted
WITH described AS (
    SELECT 'landed' AS dataset, row_number() OVER () AS place, *
    FROM (DESCRIBE SELECT * FROM station_snapshots)
    UNION ALL
    SELECT 'formatted', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM formatted)
)
SELECT
    dataset, CAST(place AS int) AS ordinal, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM station_snapshots) AS row_count
FROM described
