-- uses: typed_reports
SELECT
    file_name, "date",
    avg(ff) AS avg_ff, avg(temperature) AS avg_temperature, avg(humidite) AS avg_humidite,
    avg(rr1) AS avg_rr1, avg(rr3) AS avg_rr3, avg(rr6) AS avg_rr6,
    avg(rr12) AS avg_rr12, avg(rr24) AS avg_rr24
FROM typed_reports
WHERE numer_sta = '07149'
GROUP BY ALL
