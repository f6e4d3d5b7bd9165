-- uses: clean_update_rows, undisclosed_cas
SELECT date_trunc('month', start_date)::DATE AS month_start, field_centre,
       count(DISTINCT (well_licence_number, start_date)) AS jobs, count(*) AS ingredient_rows,
       count(u.cas_hmirc) AS undisclosed_rows
FROM clean_update_rows r LEFT JOIN undisclosed_cas u ON u.cas_hmirc = r.cas_hmirc
WHERE start_date IS NOT NULL AND field_centre IS NOT NULL
GROUP BY ALL
