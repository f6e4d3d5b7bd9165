-- uses: normalize_amounts
SELECT * FROM (
    SELECT component_trade_name, component_supplier_name_clean, component_quantity_uom,
           additive_purpose, ingredient_name_clean, cas_hmirc,
           sum(normalized_concentration::DECIMAL(38, 6))::DOUBLE / count(normalized_concentration)
               AS normalized_concentration
    FROM normalize_amounts
    GROUP BY ALL
)
WHERE COLUMNS(* EXCLUDE (normalized_concentration)) IS NOT NULL
