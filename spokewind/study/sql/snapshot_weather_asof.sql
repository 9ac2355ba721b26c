-- uses: readings, contract_sites, last_reports
SELECT
    oid, contract_name, number, r."timestamp", available_bikes, s.numer_sta,
    w."timestamp" AS report_time, temperature, ff, rr3
FROM readings r
LEFT JOIN contract_sites s USING (contract_name)
LEFT JOIN last_reports w
    ON w.numer_sta = s.numer_sta AND w."timestamp" BETWEEN r."timestamp" - INTERVAL 6 HOUR AND r."timestamp"
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY w."timestamp" DESC) = 1
