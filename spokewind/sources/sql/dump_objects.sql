SELECT file_name, line_no, CASE WHEN json_valid(line) THEN CAST(line AS json) END AS doc
FROM station_dump_lines
WHERE json_type(doc) = 'OBJECT'
