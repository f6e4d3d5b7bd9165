-- uses: clean_disclosure_rows
SELECT * EXCLUDE (total), coalesce(total, 0)::VARCHAR::DOUBLE AS concentration_sum,
       CASE WHEN total IS NULL THEN 'MISSING' WHEN total <= 0 THEN 'NOT_POSITIVE'
            WHEN total < 99 THEN 'UNDER' ELSE 'OVER' END AS problem
FROM (
    SELECT min(row_no) AS first_row_no, well_licence_number, start_date, component_trade_name,
           component_quantity_uom, count(*) AS row_count,
           sum(concentration_component::VARCHAR::DECIMAL(38, 18)) AS total
    FROM clean_disclosure_rows
    GROUP BY ALL
)
WHERE coalesce(total, 0) NOT BETWEEN 99 AND 101
