-- uses: view_wells
SELECT start_year AS year, count(*) AS wells, count(geological_pool_name) AS formation_wells
FROM view_wells
GROUP BY ALL
