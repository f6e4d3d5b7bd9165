-- uses: clean_update_rows, supplier_entries, read_well_list, read_field_pools, read_licence_list
SELECT r.* EXCLUDE (p),
       coalesce(canonical, component_supplier_name) AS component_supplier_name_clean,
       CASE WHEN component_supplier_name IS NOT NULL AND canonical IS NULL THEN 'UNMATCHED' END
           AS supplier_flag,
       if(abs(p - trunc(p)) = 0.5, 2 * round(p / 2), round(p)) / 1e6 AS pumped_amount,
       field_name, production_pool_name, geological_pool_name, licensee_clean
FROM (
    SELECT *, total_component_volume_weight * (concentration_component / 100) * 1e6 AS p
    FROM clean_update_rows
) r
LEFT JOIN supplier_entries ON "variant" = component_supplier_name
LEFT JOIN read_well_list ON uwi = uwi_display
LEFT JOIN read_field_pools USING (field_code, pool_code)
LEFT JOIN read_licence_list USING (well_licence_number)
