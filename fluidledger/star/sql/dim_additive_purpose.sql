-- uses: clean_disclosure_rows
SELECT DISTINCT additive_purpose, dense_rank() OVER (ORDER BY additive_purpose) AS purpose_id
FROM clean_disclosure_rows
WHERE additive_purpose IS NOT NULL
