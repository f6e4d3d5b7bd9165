-- uses: format_findings, row_count_drift, null_rate_drift
WITH found AS (
    SELECT * FROM format_findings
    UNION ALL
    SELECT file_id, status, '', baseline_rows, row_count FROM row_count_drift
    WHERE status NOT IN ('OK', 'NO_BASELINE')
    UNION ALL
    SELECT file_id, 'NULL_RATE_SPIKE', column_name, baseline_rate, null_rate FROM null_rate_drift
    WHERE spike
)
SELECT * FROM found
UNION ALL
SELECT file_id, 'PASSED', '', NULL, NULL FROM check_file_layout ANTI JOIN found USING (file_id)
