SELECT
    numer_sta, line_no, line,
    line = header AS is_header,
    line <> header AND line <> '' AS is_record,
    CAST(len(pieces) AS int) AS field_count,
    len(names) AS header_field_count,
    pieces[list_position(names, 'date')] AS "date",
    pieces[list_position(names, 'weather')] AS weather,
    pieces[list_position(names, 'tempMax')] AS tempMax,
    pieces[list_position(names, 'tempMin')] AS tempMin,
    pieces[list_position(names, 'precipitation')] AS precipitation
FROM (
    SELECT *, string_split(line, ';') AS pieces, string_split(header, ';') AS names
    FROM (SELECT *, arg_min(line, line_no) OVER (PARTITION BY numer_sta) AS header FROM calendar_lines)
)
