-- uses: canonicalize_suppliers, canonical_ingredient_by_cas, infer_carrier_supplier
SELECT r.*, component_supplier_name_clean, supplier_flag,
       coalesce(n.ingredient_name_clean, lower(ingredient_name)) AS ingredient_name_clean,
       carrier_fluid_supplier_inferred, carrier_fluid_supplier_confidence
FROM clean_disclosure_rows r
LEFT JOIN canonicalize_suppliers s USING (component_supplier_name)
LEFT JOIN canonical_ingredient_by_cas n USING (cas_hmirc)
LEFT JOIN infer_carrier_supplier c
    ON c.well_licence_number = if(r.component_type = 'Carrier Fluid', r.well_licence_number, NULL)
