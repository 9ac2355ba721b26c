-- uses: report_lines
SELECT file_name, line_no, numer_sta, "date", ff, t, u, rr1, rr3, rr6, rr12, rr24, field_count
FROM report_lines
WHERE is_record
