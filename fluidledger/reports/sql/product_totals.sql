-- uses: joined_facts
SELECT product, sum(amount)::DOUBLE AS volume,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE * 100 AS share_pct
FROM joined_facts
WHERE product IS NOT NULL
GROUP BY product
