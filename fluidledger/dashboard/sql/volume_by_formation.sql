-- uses: view_facts
SELECT formation, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, formation)::INTEGER AS rank
FROM view_facts
WHERE formation IS NOT NULL
GROUP BY formation
QUALIFY rank <= 15
