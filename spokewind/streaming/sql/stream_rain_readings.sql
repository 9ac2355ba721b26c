-- uses: readings, contract_sites, reports
SELECT oid, report_time, numer_sta, contract_name, number, "timestamp", available_bikes
FROM readings
JOIN contract_sites USING (contract_name)
JOIN (SELECT DISTINCT numer_sta, "timestamp" AS report_time FROM reports WHERE rr3 > 0) USING (numer_sta)
WHERE "timestamp" > report_time - INTERVAL 3 HOUR AND "timestamp" <= report_time
