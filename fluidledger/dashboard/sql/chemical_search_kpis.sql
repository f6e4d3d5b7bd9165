-- uses: search_hits
SELECT term, first(cas_hmirc ORDER BY row_no) AS cas_hmirc,
       first(chemical ORDER BY row_no) AS chemical,
       count(DISTINCT well_licence_number) AS wells, sum(amount)::DOUBLE AS volume
FROM search_hits
GROUP BY term
