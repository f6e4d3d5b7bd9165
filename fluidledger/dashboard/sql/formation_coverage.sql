-- uses: view_wells
WITH counts (level, name, wells, known) AS (
    SELECT 'all', '', count(*), count(geological_pool_name) FROM view_wells
    UNION ALL
    SELECT 'centre', field_centre, count(*), count(geological_pool_name) FROM view_wells GROUP BY 2
    UNION ALL
    SELECT 'field', field_name, count(*), count(geological_pool_name) FROM view_wells GROUP BY 2
)
SELECT level, name, wells, wells - known AS missing_wells,
       (wells - known) / nullif(wells, 0) * 100 AS null_pct
FROM counts
WHERE name IS NOT NULL
