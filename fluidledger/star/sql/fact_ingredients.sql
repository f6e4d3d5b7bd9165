-- uses: normalize_amounts
SELECT row_no, well_licence_number, cas_hmirc, component_supplier_name_clean, additive_purpose,
       component_type, component_trade_name, component_quantity_uom, total_component_volume_weight,
       carrier_fluid_supplier_inferred, carrier_fluid_supplier_confidence, concentration_component,
       concentration_hff, normalized_concentration, pumped_amount, normalized_pumped_amount,
       supplier_flag
FROM normalize_amounts
