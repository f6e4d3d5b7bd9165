-- uses: view_additives, top_chemicals
SELECT chemical, additive_purpose, sum(amount)::DOUBLE AS volume
FROM view_additives
WHERE chemical IN (SELECT chemical FROM top_chemicals WHERE rank <= 8)
GROUP BY ALL
