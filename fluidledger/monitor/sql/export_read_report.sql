-- uses: unexpected_titles, read_export_files
WITH marked AS (
    SELECT file_id, well_licence_number IS NOT NULL AS is_data,
           file_id IN (SELECT file_id FROM header_titles
                       WHERE header_line = 7 AND title = 'Well Licence Number') AS readable,
           line_no > 7 AND NOT is_data AS is_dropped, place IS NOT NULL AS is_row,
           regexp_full_match(line, '[\pZ\t-\r\x85]*') AS is_blank
    FROM export_lines
    LEFT JOIN read_export_files USING (file_id, line_no)
    LEFT JOIN (FROM export_cells WHERE place = 2) USING (file_id, line_no)
), titles AS (
    SELECT file_id, list(title ORDER BY place) AS found FROM unexpected_titles GROUP BY file_id
)
SELECT file_id, if(readable, 'OK', 'UNREADABLE') AS status, count(*) FILTER (is_data) AS data_rows,
       count(*) FILTER (readable AND is_dropped AND is_blank) AS blank_lines,
       count(*) FILTER (readable AND is_dropped AND NOT is_blank AND NOT is_row) AS footer_lines,
       count(*) FILTER (if(readable, is_dropped AND is_row, NOT is_blank)) AS unreadable_lines,
       if(readable, coalesce(found, []), NULL) AS unexpected_titles
FROM marked LEFT JOIN titles USING (file_id)
GROUP BY file_id, readable, found
