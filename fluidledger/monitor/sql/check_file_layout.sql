SELECT *, delimiter_ok AND len(missing_markers) = 0 AND header_row IS NOT DISTINCT FROM 7
           AS layout_ok
FROM (
    SELECT file_id, line_count, delimiter_ok,
           list_filter(['Well Registry Office', 'Disclaimer', 'Chemical and Water Use'],
                       lambda marker: NOT contains(preamble, marker)) AS missing_markers,
           header_row
    FROM (
        SELECT file_id, count(*) AS line_count,
               bool_or(line_no = 8 AND contains(line, '|')) AS delimiter_ok,
               coalesce(string_agg(line, chr(10)) FILTER (line_no BETWEEN 0 AND 6), '') AS preamble,
               min(line_no) FILTER (line_no BETWEEN 0 AND 20
                                    AND contains(line, 'Well Licence Number'))::INTEGER
                                        AS header_row
        FROM export_lines
        GROUP BY file_id
    )
)
