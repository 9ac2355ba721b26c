-- uses: dump_records
SELECT
    _id AS oid,
    CASE WHEN file_name IS NULL THEN 'kept'
        WHEN _id IN (SELECT _id FROM station_snapshots) THEN 'replaced' ELSE 'inserted' END AS origin,
    collect_time, contract_name, number, status, bike_stands, available_bikes, available_bike_stands
FROM (SELECT * FROM station_snapshots UNION ALL BY NAME SELECT * FROM dump_records WHERE _id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
