-- uses: report_lines
SELECT
    file_name, line_no, numer_sta, "timestamp", CAST("timestamp" AS date) AS "date",
    numbers[1] AS ff, numbers[2] - 273.15 AS temperature, numbers[3] / 100 AS humidite,
    numbers[4] AS rr1, numbers[5] AS rr3, numbers[6] AS rr6, numbers[7] AS rr12, numbers[8] AS rr24
FROM (
    SELECT
        file_name, line_no, numer_sta,
        CASE WHEN regexp_full_match("date", '\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d') AND "date" NOT LIKE '0000%'
            THEN try_strptime("date", '%Y%m%d%H%M%S') END AS "timestamp",
        list_transform([ff, t, u, rr1, rr3, rr6, rr12, rr24], lambda x: CASE
            WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(x AS double) END) AS numbers
    FROM report_lines
    WHERE is_record
)
