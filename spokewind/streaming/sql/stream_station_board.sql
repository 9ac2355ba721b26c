-- uses: polls
SELECT contract_name, number, oid, "timestamp", name, status, bike_stands, available_bikes, available_bike_stands
FROM polls
QUALIFY row_number() OVER (PARTITION BY contract_name, number ORDER BY "timestamp" DESC, oid DESC) = 1
