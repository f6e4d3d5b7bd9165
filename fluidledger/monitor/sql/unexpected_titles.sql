-- uses: header_titles, export_titles
SELECT file_id, title, place
FROM (SELECT DISTINCT file_id, title, place FROM header_titles WHERE header_line = 7)
LEFT JOIN export_titles USING (title)
QUALIFY expected_place IS NULL OR place > min(place) OVER (PARTITION BY file_id, title)
