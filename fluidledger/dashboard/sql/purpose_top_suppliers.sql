-- uses: drilled_additives
SELECT purpose, supplier, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, supplier)::INTEGER AS rank
FROM drilled_additives
WHERE supplier IS NOT NULL
GROUP BY purpose, supplier
QUALIFY rank <= 10
