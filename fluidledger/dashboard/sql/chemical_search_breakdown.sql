-- uses: search_hits
SELECT term, breakdown, label, sum(amount)::DOUBLE AS volume,
       row_number() OVER (PARTITION BY term, breakdown ORDER BY sum(amount) DESC, label)::INTEGER
           AS rank
FROM (
    SELECT term, amount, unnest(['purpose', 'supplier']) AS breakdown,
           unnest([purpose, supplier]) AS label
    FROM search_hits
)
WHERE label IS NOT NULL
GROUP BY term, breakdown, label
QUALIFY breakdown = 'purpose' OR rank <= 8
