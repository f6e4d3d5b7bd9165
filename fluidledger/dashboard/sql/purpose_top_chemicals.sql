-- uses: drilled_additives
SELECT purpose, chemical, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, chemical)::INTEGER AS rank
FROM drilled_additives
WHERE chemical IS NOT NULL
GROUP BY purpose, chemical
QUALIFY rank <= 12
