SELECT
    file_name, line_no, line,
    line = header AS is_header,
    line <> header AND line <> '' AS is_record,
    CAST(len(pieces) AS int) AS field_count,
    len(names) AS header_field_count,
    pieces[list_position(names, 'numer_sta')] AS numer_sta,
    pieces[list_position(names, 'date')] AS "date",
    pieces[list_position(names, 'ff')] AS ff,
    pieces[list_position(names, 't')] AS t,
    pieces[list_position(names, 'u')] AS u,
    pieces[list_position(names, 'rr1')] AS rr1,
    pieces[list_position(names, 'rr3')] AS rr3,
    pieces[list_position(names, 'rr6')] AS rr6,
    pieces[list_position(names, 'rr12')] AS rr12,
    pieces[list_position(names, 'rr24')] AS rr24
FROM (
    SELECT *, string_split(line, ';') AS pieces, string_split(header, ';') AS names
    FROM (SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_name) AS header FROM weather_lines)
)
