-- uses: view_wells
SELECT geological_pool_name AS formation, count(*) AS wells,
       row_number() OVER (ORDER BY count(*) DESC, geological_pool_name)::INTEGER AS rank
FROM view_wells
WHERE geological_pool_name IS NOT NULL
GROUP BY geological_pool_name
QUALIFY rank <= 15
