-- uses: clean_disclosure_rows, undisclosed_cas
SELECT cas_hmirc,
       first(name ORDER BY votes DESC, name) FILTER (name IS NOT NULL) AS ingredient_name_clean,
       sum(votes)::BIGINT AS row_count,
       count(name) AS name_variants
FROM (
    SELECT cas_hmirc, lower(ingredient_name) AS name, count(*) AS votes
    FROM clean_disclosure_rows
    WHERE cas_hmirc NOT IN (FROM undisclosed_cas)
    GROUP BY ALL
)
GROUP BY cas_hmirc
