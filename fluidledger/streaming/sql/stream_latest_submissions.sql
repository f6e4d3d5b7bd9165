-- uses: stream_clean_enrich
SELECT min(row_no) AS first_row_no, well_licence_number, start_date, last_submission_date,
       delivered_on, count(*) OVER (PARTITION BY well_licence_number, start_date) AS versions,
       count(*) AS row_count, max(total_water_volume) AS water_m3,
       sum(coalesce(pumped_amount, 0)::DECIMAL(38, 6))::DOUBLE AS pumped_total
FROM stream_clean_enrich
GROUP BY well_licence_number, start_date, last_submission_date, delivered_on
QUALIFY row_number() OVER (PARTITION BY well_licence_number, start_date
                           ORDER BY last_submission_date DESC NULLS LAST, delivered_on DESC) = 1
