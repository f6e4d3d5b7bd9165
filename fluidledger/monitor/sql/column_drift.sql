-- uses: header_titles, export_titles, check_file_layout
WITH found AS (SELECT * FROM header_titles WHERE is_found)
SELECT file_id, 'COLUMN_MISSING' AS change, title
FROM (
    SELECT file_id, unnest((SELECT list(title) FROM export_titles)) AS title
    FROM check_file_layout WHERE header_row IS NOT NULL
) ANTI JOIN found USING (file_id, title)
UNION
SELECT file_id, 'COLUMN_ADDED', title FROM found ANTI JOIN export_titles USING (title)
UNION
SELECT file_id, 'COLUMN_ORDER', ''
FROM found JOIN export_titles USING (title)
QUALIFY expected_place <= lag(expected_place) OVER (PARTITION BY file_id ORDER BY place)
