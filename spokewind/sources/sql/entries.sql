-- uses: entry_lines
SELECT
    numer_sta, line_no, parsed AS "date", weather,
    numbers[1] AS tempMax, numbers[2] AS tempMin, numbers[3] AS precipitation
FROM (
    SELECT
        numer_sta, line_no, weather,
        CASE WHEN regexp_full_match("date", '\d{4}-\d\d-\d\d') AND "date" NOT LIKE '0000%'
            THEN try_cast("date" AS date) END AS parsed,
        list_transform([tempMax, tempMin, precipitation], lambda x: CASE
            WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(x AS double) END) AS numbers
    FROM entry_lines
    WHERE is_record
)
WHERE parsed IS NOT NULL
