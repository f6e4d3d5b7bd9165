-- uses: package_rows
WITH counts AS (
    SELECT formation, group_kind, name, count(DISTINCT well_licence_number) AS wells,
           count(DISTINCT product) AS products
    FROM package_rows
    GROUP BY ALL
), depths AS (
    SELECT formation, group_kind, name,
           min(depth) AS tvd_min,
           sum(depth::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE / count(depth) AS tvd_avg,
           max(depth) AS tvd_max
    FROM (
        SELECT DISTINCT formation, group_kind, name, well_licence_number,
               max_true_vertical_depth AS depth
        FROM package_rows
    )
    GROUP BY ALL
)
SELECT formation, group_kind, name,
       row_number() OVER (PARTITION BY formation, group_kind ORDER BY wells DESC, name)::INTEGER
           AS rank,
       wells, products, tvd_min, tvd_avg, tvd_max
FROM counts JOIN depths USING (formation, group_kind, name)
QUALIFY rank <= 10
