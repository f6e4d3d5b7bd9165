-- uses: null_counts
SELECT file_id, column_name, null_rate, baseline_rate,
       coalesce(null_rate - baseline_rate > 0.05::DOUBLE, false) AS spike
FROM null_counts
