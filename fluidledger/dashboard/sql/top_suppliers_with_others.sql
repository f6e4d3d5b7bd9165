-- uses: supplier_market_share
SELECT rank, supplier, volume, share_pct FROM supplier_market_share WHERE rank <= 10
UNION ALL
SELECT 11, 'All others', sum(total)::DOUBLE, sum(total)::DOUBLE / nullif(max(market),
       0)::DOUBLE * 100
FROM supplier_ranking
WHERE rank > 10
HAVING sum(total) > 0
