-- uses: clean_disclosure_rows
WITH RECURSIVE pairs AS (
    SELECT DISTINCT cas_hmirc, lower(ingredient_name) AS name
    FROM clean_disclosure_rows
    WHERE ingredient_name IS NOT NULL AND regexp_full_match(cas_hmirc, '\d{2,7}-\d\d-\d')
), links AS (
    SELECT DISTINCT a.cas_hmirc AS here, b.cas_hmirc AS there FROM pairs a JOIN pairs b USING (name)
), reached AS (
    SELECT cas_hmirc, cas_hmirc AS here FROM pairs
    UNION
    SELECT cas_hmirc, there FROM reached JOIN links USING (here)
), members AS (
    SELECT cas_hmirc, min(here) AS group_cas FROM reached GROUP BY cas_hmirc
)
SELECT cas_hmirc, group_cas, group_size, group_names
FROM members JOIN (
    SELECT group_cas, count(DISTINCT cas_hmirc) AS group_size, count(DISTINCT name) AS group_names
    FROM members JOIN pairs USING (cas_hmirc)
    GROUP BY group_cas
) USING (group_cas)
