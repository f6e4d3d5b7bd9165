-- uses: enrich_disclosures
SELECT operator, year, count(*) AS jobs, count(water) AS jobs_with_water,
       coalesce(sum(water::VARCHAR::DECIMAL(38, 18)), 0)::VARCHAR::DOUBLE AS water_m3,
       water_m3 / nullif(count(water), 0) AS avg_water_m3
FROM (
    SELECT well_licence_number, start_date, licensee_clean AS operator, start_year AS year,
           max(total_water_volume) FILTER (total_water_volume > 0) AS water
    FROM enrich_disclosures
    WHERE start_date IS NOT NULL AND licensee_clean IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
