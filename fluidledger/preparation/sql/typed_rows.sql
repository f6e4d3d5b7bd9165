-- uses: tidy_rows
WITH parsed AS (
    SELECT * EXCLUDE (last_submission_date, start_date, end_date, number_of_stages,
                      bottom_hole_latitude, bottom_hole_longitude, max_true_vertical_depth,
                      total_water_volume, total_component_volume_weight, concentration_component,
                      concentration_hff),
           list_filter([TRY_CAST(regexp_extract(COLUMNS('_date$'),
               '^(\d{4}-\d\d-\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}$', 1) AS DATE)],
               lambda day: year(day) > 0)[1],
           list_filter([TRY_CAST(regexp_extract(COLUMNS('^(number|bottom|max|total|concentration)_'),
               '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)],
               lambda number: isfinite(number))[1]
    FROM tidy_rows
)
SELECT origin, row_no, ltrim(well_licence_number, '0') AS well_licence_number, last_submission_date,
       upper(licensee) AS licensee, field_centre, uwi, well_name,
       CASE WHEN number_of_stages = floor(number_of_stages)
            THEN TRY_CAST(number_of_stages AS INTEGER) END AS number_of_stages,
       bottom_hole_latitude, bottom_hole_longitude, production_fluid_type, max_true_vertical_depth,
       total_water_volume, start_date, end_date, component_type, component_trade_name,
       component_quantity_uom, total_component_volume_weight,
       upper(component_supplier_name) AS component_supplier_name, additive_purpose, ingredient_name,
       cas_hmirc, concentration_component, concentration_hff,
       year(start_date)::INTEGER AS start_year, month(start_date)::INTEGER AS start_month,
       delivered_on
FROM parsed
