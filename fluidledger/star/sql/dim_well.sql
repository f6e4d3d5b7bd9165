-- uses: enrich_disclosures
SELECT well_licence_number, uwi, well_name, licensee, licensee_clean, field_centre,
       production_fluid_type, number_of_stages, bottom_hole_latitude, bottom_hole_longitude,
       max_true_vertical_depth, total_water_volume, start_date, end_date, start_year, start_month,
       field_name, production_pool_name, geological_pool_name
FROM enrich_disclosures
QUALIFY row_no = min(row_no) OVER (PARTITION BY well_licence_number)
