-- uses: reports
SELECT *
FROM reports
QUALIFY row_number() OVER (PARTITION BY numer_sta, "timestamp" ORDER BY file_name DESC, line_no DESC) = 1
