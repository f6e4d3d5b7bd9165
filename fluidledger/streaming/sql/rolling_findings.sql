-- uses: format_findings, row_count_drift, null_counts
WITH files AS (
    SELECT file_id,
           (SELECT max(b.file_id) FROM row_count_drift b WHERE b.file_id < f.file_id)
               AS baseline_file_id
    FROM check_file_layout f
), sizes AS (
    SELECT own.file_id, own.row_count AS actual, coalesce(b.row_count, own.baseline_rows)
           AS expected
    FROM row_count_drift own JOIN files USING (file_id)
    LEFT JOIN row_count_drift b ON b.file_id = baseline_file_id
), rates AS (
    SELECT own.file_id, own.column_name, own.null_rate AS actual,
           if(baseline_file_id IS NULL, own.baseline_rate, b.saved_rate) AS expected
    FROM null_counts own JOIN files USING (file_id)
    LEFT JOIN null_counts b ON b.file_id = baseline_file_id AND b.column_name = own.column_name
), found AS (
    SELECT * FROM format_findings
    UNION ALL
    SELECT file_id, if(actual < expected, 'ROW_COUNT_DECREASED', 'ROW_COUNT_LARGE_INCREASE'), '',
           expected, actual
    FROM sizes
    WHERE actual < expected OR (actual - expected) / nullif(expected, 0) * 100 > 50
    UNION ALL
    SELECT file_id, 'NULL_RATE_SPIKE', column_name, expected, actual FROM rates
    WHERE actual - expected > 0.05::DOUBLE
)
SELECT file_id, coalesce(check_name, 'PASSED') AS check_name, coalesce(subject, '') AS subject,
       baseline_file_id, expected, actual
FROM files LEFT JOIN found USING (file_id)
