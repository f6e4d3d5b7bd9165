-- uses: normalize_amounts
WITH weighed AS (
    SELECT *, if(normalized_pumped_amount > 0, normalized_pumped_amount, NULL)::VARCHAR::DECIMAL(28, 6)
              * CASE WHEN lower(component_quantity_uom) IN ('litres', 'liters', 'l', 'kg') THEN 1
                     WHEN lower(component_quantity_uom)
                         IN ('m3', 'm³', 'metric tonnes', 'tonnes', 't') THEN 1000 END AS mass
    FROM normalize_amounts
), chemicals AS (
    SELECT min(row_no) AS first_row_no, well_licence_number, start_date, cas_hmirc,
           ingredient_name_clean,
           sum(concentration_hff::VARCHAR::DECIMAL(38, 24))::VARCHAR::DOUBLE AS reported_pct,
           sum(mass)::VARCHAR::DOUBLE AS mass_kg,
           if(sum(count(mass) FILTER (component_type = 'Carrier Fluid')) OVER job > 0,
              mass_kg / (sum(sum(mass)) OVER job)::VARCHAR::DOUBLE * 100, NULL) AS estimated_pct
    FROM weighed
    GROUP BY well_licence_number, start_date, cas_hmirc, ingredient_name_clean
    WINDOW job AS (PARTITION BY well_licence_number, start_date)
)
SELECT *, coalesce(reported_pct, estimated_pct) AS fluid_pct,
       CASE WHEN reported_pct IS NOT NULL THEN 'REPORTED'
            WHEN estimated_pct IS NOT NULL THEN 'ESTIMATED' END AS basis
FROM chemicals
