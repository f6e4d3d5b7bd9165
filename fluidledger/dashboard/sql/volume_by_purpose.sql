-- uses: view_additives
SELECT purpose, sum(amount)::DOUBLE AS volume,
       row_number() OVER (ORDER BY sum(amount) DESC, purpose)::INTEGER AS rank,
       rank <= 8 AS in_top8,
       row_number() OVER (ORDER BY purpose)::INTEGER AS option_no
FROM view_additives
GROUP BY purpose
