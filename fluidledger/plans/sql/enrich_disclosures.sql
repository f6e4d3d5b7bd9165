-- uses: normalize_amounts, read_well_list, read_field_pools, read_licence_list
SELECT r.*, field_name, production_pool_name, geological_pool_name, licensee_clean
FROM normalize_amounts r
LEFT JOIN read_well_list ON uwi = uwi_display
LEFT JOIN read_field_pools USING (field_code, pool_code)
LEFT JOIN read_licence_list USING (well_licence_number)
