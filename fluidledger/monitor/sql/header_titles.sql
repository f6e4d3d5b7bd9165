-- uses: export_cells, check_file_layout
-- The titles on line 7 and on the line where the header was found.
SELECT * FROM (
    SELECT file_id, line_no AS header_line, line_no IS NOT DISTINCT FROM header_row AS is_found,
       place,
           regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS title
    FROM export_cells JOIN check_file_layout USING (file_id)
    WHERE line_no IN (7, header_row)
)
WHERE title <> ''
