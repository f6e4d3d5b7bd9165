-- uses: download_row_texts
SELECT file_id, min(file_id) OVER (PARTITION BY lines) AS same_file_as,
       CASE WHEN contents IS NOT NULL THEN min(file_id) OVER (PARTITION BY contents) END
           AS same_rows_as
FROM (
    SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS lines
    FROM export_lines GROUP BY file_id
)
LEFT JOIN (
    SELECT file_id, string_agg(content, chr(10) ORDER BY content) AS contents
    FROM download_row_texts GROUP BY file_id
) USING (file_id)
