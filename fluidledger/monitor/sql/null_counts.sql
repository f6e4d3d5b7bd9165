-- uses: download_rows, header_titles, stored_baseline
WITH cells AS (
    SELECT file_id,
           unnest(['Well Licence Number', 'Licensee', 'Component Type', 'Ingredient Name',
                   'Concentration Component']) AS title,
           unnest([well_licence_number, licensee, component_type, ingredient_name,
                   concentration_component]) AS cell,
           unnest([rates.well_licence_number, rates.licensee, rates.component_type,
                   rates.ingredient_name, rates.concentration_component]) AS baseline_rate
    FROM (SELECT *, (SELECT null_rates FROM stored_baseline) AS rates FROM download_rows)
), counted AS (
    SELECT file_id, replace(lower(title), ' ', '_') AS column_name, baseline_rate,
           count(*) - count(cell) AS null_rows, count(*) AS all_rows
    FROM cells SEMI JOIN (FROM header_titles WHERE is_found) USING (file_id, title)
    GROUP BY ALL
)
SELECT *, null_rows / all_rows AS null_rate, null_rows * 10000 / all_rows AS steps,
       if(steps - trunc(steps) = 0.5, 2 * round(steps / 2), round(steps)) / 10000 AS saved_rate
FROM counted
