-- uses: entries
SELECT * FROM entries
QUALIFY row_number() OVER (PARTITION BY numer_sta, "date" ORDER BY line_no DESC) = 1
