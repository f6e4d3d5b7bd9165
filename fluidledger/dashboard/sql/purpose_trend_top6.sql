-- uses: view_additives, volume_by_purpose
SELECT start_year AS year, purpose, sum(amount)::DOUBLE AS volume
FROM view_additives
WHERE purpose IN (SELECT purpose FROM volume_by_purpose WHERE rank <= 6)
GROUP BY ALL
