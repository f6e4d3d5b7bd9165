-- One row per field of each line, unquoted.
SELECT file_id, line_no, place,
       if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell) AS cell
FROM (
    SELECT file_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(ltrim(line, chr(65279)) || '|',
                                     '("(?:[^"]|"")*"|[^|]*)\|', 1) AS cells
        FROM export_lines
    )
)
