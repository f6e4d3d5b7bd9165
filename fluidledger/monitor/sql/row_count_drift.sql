-- uses: download_rows, check_file_layout, stored_baseline
SELECT *,
       if(baseline_rows = 0, 0, (row_count - baseline_rows) / baseline_rows * 100) AS change_pct,
       CASE WHEN baseline_rows IS NULL THEN 'NO_BASELINE'
            WHEN row_count < baseline_rows THEN 'ROW_COUNT_DECREASED'
            WHEN change_pct > 50 THEN 'ROW_COUNT_LARGE_INCREASE' ELSE 'OK' END AS status
FROM (
    SELECT file_id, count(line_no) AS row_count,
           (SELECT b.row_count FROM stored_baseline b) AS baseline_rows
    FROM check_file_layout LEFT JOIN download_rows USING (file_id)
    WHERE header_row IS NOT NULL
    GROUP BY file_id
)
