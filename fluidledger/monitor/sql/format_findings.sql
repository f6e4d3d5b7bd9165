-- uses: check_file_layout, column_drift, unmatched_suppliers
-- The findings that need no baseline.
SELECT file_id, 'DELIMITER' AS check_name, '' AS subject, NULL::DOUBLE AS expected,
       NULL::DOUBLE AS actual
FROM check_file_layout WHERE NOT delimiter_ok
UNION ALL
SELECT file_id, 'PREAMBLE', unnest(missing_markers), NULL, NULL FROM check_file_layout
UNION ALL
SELECT file_id, 'HEADER_MISSING', '', NULL, NULL FROM check_file_layout WHERE header_row IS NULL
UNION ALL
SELECT file_id, 'HEADER_POSITION', '', 7, header_row FROM check_file_layout WHERE header_row <> 7
UNION ALL
SELECT file_id, change, title, NULL, NULL FROM column_drift
UNION ALL
SELECT file_id, 'UNMATCHED_SUPPLIERS', '', 0, count(*) FROM unmatched_suppliers GROUP BY file_id
