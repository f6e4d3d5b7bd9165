-- uses: supplier_ranking
SELECT supplier, total::DOUBLE AS volume,
       if(abs(tenths - trunc(tenths)) = 0.5, 2 * round(tenths / 2), round(tenths)) / 10 + 0
           AS share_pct,
       rank
FROM (
    SELECT *, (total * 1000000000)::HUGEINT / nullif(market * 1000000, 0)::HUGEINT AS tenths
    FROM supplier_ranking
)
