-- uses: clean_disclosure_rows
WITH texts AS (
    SELECT well_licence_number, row_no, COLUMNS([
               'uwi', 'well_name', 'licensee', 'field_centre', 'production_fluid_type',
               'number_of_stages', 'bottom_hole_latitude', 'bottom_hole_longitude',
               'max_true_vertical_depth', 'start_date', 'end_date', 'start_year', 'start_month'
           ])::VARCHAR,
           (max(total_water_volume) FILTER (total_water_volume > 0)
               OVER (PARTITION BY well_licence_number, start_date))::VARCHAR AS total_water_volume
    FROM clean_disclosure_rows
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (COLUMNS(* EXCLUDE (well_licence_number, row_no))))
), differing AS (
    SELECT *, first_value(value) OVER (PARTITION BY well_licence_number, attribute ORDER BY row_no)
                  AS shown
    FROM cells
    QUALIFY value IS NOT NULL AND value IS DISTINCT FROM shown
)
SELECT well_licence_number, attribute, shown, count(DISTINCT value) AS other_values,
       count(*) AS other_rows
FROM differing
GROUP BY ALL
