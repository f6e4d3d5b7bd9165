-- uses: normalize_amounts, tidy_rows
WITH measures AS (
    SELECT unnest(range(6)) AS place,
           unnest(['concentration_component', 'concentration_hff', 'total_component_volume_weight',
                   'pumped_amount', 'normalized_concentration', 'normalized_pumped_amount'])
               AS column_name
), cells AS (
    SELECT n.row_no, unnest(range(6)) AS place,
           unnest([n.concentration_component, n.concentration_hff, n.total_component_volume_weight,
                   pumped_amount, normalized_concentration, normalized_pumped_amount]) AS number,
           unnest([t.concentration_component, t.concentration_hff, t.total_component_volume_weight])
               AS filed
    FROM normalize_amounts n JOIN tidy_rows t ON t.row_no = n.row_no AND t.origin = 'base'
)
SELECT column_name, count(number) AS filled_rows, count(row_no) - count(number) AS null_rows,
       count(*) FILTER (number = 0) AS zero_rows,
       count(filed) FILTER (number IS NULL) AS unreadable_rows
FROM measures LEFT JOIN cells USING (place)
GROUP BY column_name
