-- uses: typed_rows
SELECT * FROM typed_rows
QUALIFY rank() OVER (PARTITION BY well_licence_number, start_date
                     ORDER BY last_submission_date DESC NULLS LAST,
                     delivered_on DESC NULLS LAST) = 1
