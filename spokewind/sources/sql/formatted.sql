-- uses: timed_snapshots
SELECT
    address, available_bike_stands, available_bikes, banking, bike_stands, bonus,
    repaired AS company, contract_name, country, name, number, status,
    "timestamp", "date", day_dig, "day"
FROM timed_snapshots
