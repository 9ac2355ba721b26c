-- uses: typed_reports
SELECT file_name, "date", ff, rr1, rr3, rr6, rr12, rr24, "timestamp", temperature, humidite
FROM typed_reports
WHERE numer_sta = '07149'
