-- uses: clean_disclosure_rows, supplier_entries
SELECT component_supplier_name,
       coalesce(canonical, component_supplier_name) AS component_supplier_name_clean,
       CASE WHEN canonical IS NULL THEN 'UNMATCHED' END AS supplier_flag,
       count(*) AS row_count
FROM clean_disclosure_rows
LEFT JOIN supplier_entries ON "variant" = component_supplier_name
WHERE component_supplier_name IS NOT NULL
GROUP BY ALL
