-- uses: normalize_amounts
WITH filings AS (
    SELECT ltrim(regexp_extract(well_licence_number, '[0-9]+'), '0') AS licence,
           date_trunc('month', month) AS filed_for,
           if(isfinite(oil_m3), oil_m3, NULL)::VARCHAR::DECIMAL(38, 18) AS oil,
           if(isfinite(gas_e3m3), gas_e3m3, NULL)::VARCHAR::DECIMAL(38, 18) AS gas
    FROM well_production
    WHERE regexp_full_match(well_licence_number, '[\pZ\t-\r\x85]*[0-9]+[\pZ\t-\r\x85]*')
    QUALIFY row_no = max(row_no) OVER (PARTITION BY licence, filed_for)
), jobs AS (
    SELECT well_licence_number, start_date,
           max(total_water_volume) FILTER (total_water_volume > 0) AS water_m3,
           lead(start_date) OVER (PARTITION BY well_licence_number ORDER BY start_date) AS next_start
    FROM normalize_amounts
    WHERE start_date IS NOT NULL
    GROUP BY well_licence_number, start_date
), recipes AS (
    SELECT well_licence_number, start_date,
           array_to_string(list_sort(list(purpose ORDER BY pumped DESC, purpose)[:3]), ' + ') AS recipe
    FROM (
        SELECT well_licence_number, start_date, additive_purpose AS purpose,
               coalesce(sum(pumped_amount::VARCHAR::DECIMAL(38, 6)), 0) AS pumped
        FROM normalize_amounts
        WHERE additive_purpose IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT well_licence_number, start_date, water_m3, recipe, count(filed_for) AS reported_months,
       sum(oil)::VARCHAR::DOUBLE AS oil_m3, sum(gas)::VARCHAR::DOUBLE AS gas_e3m3
FROM jobs
LEFT JOIN recipes USING (well_licence_number, start_date)
LEFT JOIN filings ON licence = well_licence_number
    AND date_diff('month', start_date, filed_for) BETWEEN 1 AND 12
    AND filed_for <= coalesce(next_start, 'infinity')
GROUP BY ALL
