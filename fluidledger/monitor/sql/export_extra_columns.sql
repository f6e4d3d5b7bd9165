-- uses: unexpected_titles, read_export_files
SELECT file_id, line_no, place::INTEGER AS place, title,
       if(cell IN (FROM null_words) OR cell = ' ', NULL, cell) AS value
FROM read_export_files
JOIN unexpected_titles USING (file_id)
LEFT JOIN export_cells USING (file_id, line_no, place)
