-- uses: joined_facts
SELECT supplier, product, sum(amount)::DOUBLE AS volume
FROM joined_facts
WHERE supplier IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
