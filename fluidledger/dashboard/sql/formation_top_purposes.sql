-- uses: view_additives
SELECT purpose, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, purpose)::INTEGER AS rank
FROM view_additives
WHERE formation IS NOT NULL
GROUP BY purpose
QUALIFY rank <= 8
