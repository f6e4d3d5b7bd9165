-- uses: view_facts
SELECT product, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, product)::INTEGER AS rank
FROM view_facts
WHERE product IS NOT NULL
GROUP BY product
QUALIFY rank <= 12
