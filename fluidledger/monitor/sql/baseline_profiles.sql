-- uses: row_count_drift, header_titles, null_counts
SELECT file_id, header_row, column_titles, row_count,
       max(saved_rate) FILTER (column_name = 'well_licence_number')
           AS well_licence_number_null_rate,
       max(saved_rate) FILTER (column_name = 'licensee') AS licensee_null_rate,
       max(saved_rate) FILTER (column_name = 'component_type') AS component_type_null_rate,
       max(saved_rate) FILTER (column_name = 'ingredient_name') AS ingredient_name_null_rate,
       max(saved_rate) FILTER (column_name = 'concentration_component')
           AS concentration_component_null_rate
FROM row_count_drift
JOIN check_file_layout USING (file_id)
JOIN (
    SELECT file_id, list(title ORDER BY place) AS column_titles
    FROM header_titles WHERE is_found GROUP BY file_id
) USING (file_id)
LEFT JOIN null_counts USING (file_id)
GROUP BY ALL
