-- uses: package_rows, formation_cards
WITH lines AS (
    SELECT formation, group_kind, name, additive_purpose, product, rank, wells, products,
           tvd_min, tvd_avg, tvd_max,
           (sum(amount) * 1000000)::HUGEINT / (max(wells) * 100000) AS mean
    FROM formation_cards JOIN package_rows USING (formation, group_kind, name)
    WHERE product IS NOT NULL
    GROUP BY ALL
), rounded AS (
    SELECT *, if(abs(mean - trunc(mean)) = 0.5, 2 * round(mean / 2), round(mean))::BIGINT AS tenths
    FROM lines
), totalled AS (
    SELECT * EXCLUDE (mean, tenths), tenths / 10 AS avg_per_well,
           sum(tenths) OVER (PARTITION BY formation, group_kind, name, additive_purpose) / 10
               AS purpose_total
    FROM rounded
)
SELECT *, row_number() OVER (
    PARTITION BY formation, group_kind, name
    ORDER BY purpose_total DESC, avg_per_well DESC, additive_purpose, product)::INTEGER AS position
FROM totalled
