-- Covers cells whose spans follow each other without other elements in between.
SELECT
    page_id, fetched_at,
    nullif(place.site, '') AS numer_sta,
    make_date(try_cast(place.year AS int), try_cast(place.month AS int), 1) AS month_start,
    CAST(day(last_day(month_start)) AS int) AS day_count,
    [regexp_extract(c, '>([^<]*)', 1) FOR c IN cells
        IF regexp_matches(c, '^[^>]*\sclass=["'']show-for-large-up["'']')] AS labels,
    flatten([regexp_extract_all(c, '<span class="high"><span class="wx-value">([^<]*)', 1) FOR c IN wide
        IF regexp_matches(c, '^[^>]*\sclass=["'']values highLow["'']')]) AS highs,
    flatten([regexp_extract_all(c, '<span class="low"><span class="wx-value">([^<]*)', 1) FOR c IN wide
        IF regexp_matches(c, '^[^>]*\sclass=["'']values highLow["'']')]) AS lows,
    flatten([regexp_extract_all(c, '<span class="wx-value">([^<]*)', 1) FOR c IN wide
        IF regexp_matches(c, '^[^>]*\sclass=["'']values precip["'']')]) AS rains,
    coalesce(
        len(labels) = day_count AND len(highs) = 2 * day_count
        AND len(lows) = 2 * day_count AND len(rains) = 2 * day_count,
        false
    ) AS complete
FROM (
    SELECT
        page_id, fetched_at,
        regexp_extract(url, '/history/(\d+)/(\d{4})/0*(1[0-2]|[1-9])/', ['site', 'year', 'month']) AS place,
        string_split(
            regexp_replace(coalesce(html, ''), '<!--.*?(-->|$)', '', 'gs')
                .replace('&deg;', '°').replace('&#176;', '°').replace('&amp;', '&'),
            '<td'
        )[2:] AS cells,
        [c FOR c IN cells IF regexp_matches(c, '^[^>]*\scolspan=["'']2["'']')] AS wide
    FROM calendar_pages
)
