-- uses: fact_ingredients, dim_well, dim_ingredient, dim_supplier, dim_additive_purpose
SELECT 'fact_ingredients' AS table_name, count(*) AS row_count, 17 AS column_count,
       NULL::BIGINT AS linked_fact_rows
FROM fact_ingredients
UNION ALL
SELECT 'dim_well', count(*), 19, (SELECT count(*) FROM fact_ingredients) FROM dim_well
UNION ALL
SELECT 'dim_ingredient', count(*), 4, (SELECT count(cas_hmirc) FROM fact_ingredients)
FROM dim_ingredient
UNION ALL
SELECT 'dim_supplier', count(*), 2,
       (SELECT count(component_supplier_name_clean) FROM fact_ingredients)
FROM dim_supplier
UNION ALL
SELECT 'dim_additive_purpose', count(*), 2, (SELECT count(additive_purpose) FROM fact_ingredients)
FROM dim_additive_purpose
