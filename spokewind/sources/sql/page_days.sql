-- uses: page_lists
SELECT
    page_id, fetched_at, complete, row_count, day_count, month_start, numer_sta,
    CAST(pos AS int) AS pos,
    month_start + CAST(pos AS int) AS "date",
    string_split(labels[pos + 1], chr(10) || '  ')[2] AS weather,
    list_transform(
        [
            replace(highs[2 * pos + 1], '°', ''),
            replace(lows[2 * pos + 1], '°', ''),
            replace(string_split(string_split(rains[2 * pos + 1], chr(10) || chr(9) || chr(9))[1], chr(10))[2], ' ', '')
        ],
        lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(x AS double) END
    ) AS numbers,
    numbers[1] AS tempMax, numbers[2] AS tempMin, numbers[3] AS precipitation
FROM (
    SELECT
        *,
        greatest(len(labels), (len(highs) + 1) // 2, (len(lows) + 1) // 2, (len(rains) + 1) // 2) AS row_count,
        unnest(range(row_count)) AS pos
    FROM page_lists
)
