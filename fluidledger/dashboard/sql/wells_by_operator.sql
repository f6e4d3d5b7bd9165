-- uses: view_wells
SELECT licensee_clean AS operator, count(*) AS wells,
       row_number() OVER (ORDER BY count(*) DESC, licensee_clean)::INTEGER AS rank
FROM view_wells
WHERE licensee_clean IS NOT NULL
GROUP BY licensee_clean
QUALIFY rank <= 10
