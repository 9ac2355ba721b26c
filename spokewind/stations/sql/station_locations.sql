SELECT DISTINCT banking, bike_stands, bonus, contract_name, country, name, number, lat, lng
FROM station_snapshots
