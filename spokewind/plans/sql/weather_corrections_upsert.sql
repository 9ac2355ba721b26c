-- uses: last_reports
SELECT numer_sta, "timestamp", ff, temperature, humidite, rr1, rr3, rr6, rr12, rr24, file_name, line_no
FROM last_reports
