-- uses: view_additives
SELECT chemical, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, chemical)::INTEGER AS rank
FROM view_additives
WHERE formation IS NOT NULL AND chemical IS NOT NULL
GROUP BY chemical
QUALIFY rank <= 10
