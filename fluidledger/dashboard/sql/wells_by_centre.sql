-- uses: view_wells
SELECT field_centre AS centre, count(*) AS wells,
       row_number() OVER (ORDER BY count(*) DESC, field_centre)::INTEGER AS rank
FROM view_wells
WHERE field_centre IS NOT NULL
GROUP BY field_centre
