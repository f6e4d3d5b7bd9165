-- uses: typed_rows, undisclosed_cas
-- The vote is held again in full after each delivery; the null date is the start.
WITH dates AS (
    SELECT delivered_on AS as_of FROM disclosure_updates UNION SELECT NULL
), winners AS (
    SELECT as_of, cas_hmirc, lower(ingredient_name) AS name, count(*) AS votes
    FROM dates JOIN typed_rows ON delivered_on IS NULL OR delivered_on <= as_of
    WHERE cas_hmirc NOT IN (FROM undisclosed_cas) AND ingredient_name IS NOT NULL
    GROUP BY as_of, cas_hmirc, name
    QUALIFY row_number() OVER (PARTITION BY as_of, cas_hmirc ORDER BY votes DESC, name) = 1
)
SELECT as_of AS delivered_on, cas_hmirc,
       lag(name) OVER (PARTITION BY cas_hmirc ORDER BY as_of NULLS FIRST) AS old_name,
       name AS new_name, votes
FROM winners
QUALIFY as_of IS NOT NULL AND old_name IS DISTINCT FROM name
