-- uses: typed_reports
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_header) AS header_count,
    count(*) FILTER (NOT is_header AND line = '') AS empty_count,
    count(*) FILTER (is_record) AS report_count,
    count(*) FILTER (is_record AND field_count < header_field_count) AS short_count,
    count(*) FILTER (is_record AND field_count > header_field_count) AS long_count,
    count(*) FILTER (is_record AND "timestamp" IS NULL) AS bad_date_count,
    count(*) FILTER (is_record AND coalesce(typed_reports.numer_sta, '') = '') AS no_site_count,
    count(*) FILTER (is_record) - count(DISTINCT line) FILTER (is_record) AS copy_count
FROM report_lines
LEFT JOIN typed_reports USING (file_name, line_no)
GROUP BY file_name
