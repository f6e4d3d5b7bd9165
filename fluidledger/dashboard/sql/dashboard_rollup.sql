-- uses: view_facts
WITH faceted AS (
    SELECT well_licence_number, start_year, amount,
           unnest(['operator', 'centre', 'formation', 'supplier', 'purpose']) AS facet,
           unnest([licensee_clean, field_centre, formation, supplier, purpose]) AS value
    FROM view_facts
)
SELECT facet, value, period, count(DISTINCT well_licence_number) AS wells, count(*) AS fact_rows,
       sum(amount)::DOUBLE AS volume
FROM (SELECT *, unnest([start_year::VARCHAR, 'all']) AS period FROM faceted)
WHERE value IS NOT NULL
GROUP BY ALL
