-- uses: view_facts
SELECT supplier, sum(amount) AS total, sum(sum(amount)) OVER () AS market,
       row_number() OVER (ORDER BY sum(amount) DESC, supplier)::INTEGER AS rank
FROM view_facts
WHERE supplier IS NOT NULL
GROUP BY supplier
