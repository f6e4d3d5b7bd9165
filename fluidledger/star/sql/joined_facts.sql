-- uses: fact_ingredients, dim_well, dim_ingredient
-- Each fact row with its well and chemical, and its amount as a decimal that sums exactly.
SELECT *, component_supplier_name_clean AS supplier, component_trade_name AS product,
       additive_purpose AS purpose, ingredient_name_display AS chemical,
       geological_pool_name AS formation,
       coalesce(normalized_pumped_amount, 0)::DECIMAL(38, 6) AS amount
FROM fact_ingredients
JOIN dim_well USING (well_licence_number)
LEFT JOIN dim_ingredient USING (cas_hmirc)
