-- uses: clean_disclosure_rows, canonical_ingredient_by_cas
WITH named AS (
    SELECT lower(ingredient_name) AS name, cas_hmirc,
           cas_hmirc NOT IN (FROM undisclosed_cas) AS disclosed
    FROM clean_disclosure_rows WHERE ingredient_name IS NOT NULL
), evidence AS (
    SELECT name, cas_hmirc, count(*) AS votes, sum(count(*)) OVER (PARTITION BY name) AS all_votes
    FROM named WHERE disclosed
    GROUP BY name, cas_hmirc
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY votes DESC, cas_hmirc) = 1
)
SELECT name, fallback_rows, coalesce(all_votes, 0)::BIGINT AS evidence_rows,
       cas_hmirc AS suggested_cas, coalesce(votes, 0) AS supporting_rows,
       ingredient_name_clean AS suggested_name
FROM (SELECT name, count(*) AS fallback_rows FROM named WHERE disclosed IS NOT TRUE GROUP BY name)
LEFT JOIN evidence USING (name)
LEFT JOIN canonical_ingredient_by_cas USING (cas_hmirc)
