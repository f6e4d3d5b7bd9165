-- uses: header_titles, export_titles, null_words
WITH places AS (
    SELECT file_id, header_line, is_found, expected_place, min(place) AS place
    FROM header_titles JOIN export_titles USING (title)
    GROUP BY ALL
), picked AS (
    SELECT file_id, line_no, header_line, is_found,
           map_from_entries(list((expected_place, if(cell IN (FROM null_words) OR cell = ' ', NULL,
           cell))))
               AS v
    FROM export_cells JOIN places USING (file_id, place)
    WHERE line_no > header_line
    GROUP BY file_id, line_no, header_line, is_found
)
SELECT header_line, is_found, file_id, line_no,
       v[1] AS well_licence_number, v[2] AS last_submission_date, v[3] AS licensee,
       v[4] AS field_centre, v[5] AS uwi, v[6] AS well_name, v[7] AS number_of_stages,
       v[8] AS bottom_hole_latitude, v[9] AS bottom_hole_longitude, v[10] AS production_fluid_type,
       v[11] AS max_true_vertical_depth, v[12] AS total_water_volume, v[13] AS start_date,
       v[14] AS end_date, v[15] AS component_type, v[16] AS component_trade_name,
       v[17] AS component_quantity_uom, v[18] AS total_component_volume_weight,
       v[19] AS component_supplier_name, v[20] AS additive_purpose, v[21] AS ingredient_name,
       v[22] AS cas_hmirc, v[23] AS concentration_component, v[24] AS concentration_hff
FROM picked
WHERE regexp_full_match(v[1], '[\pZ\t-\r\x85]*[0-9]+[\pZ\t-\r\x85]*')
