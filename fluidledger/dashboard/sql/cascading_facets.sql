-- uses: saved_picks
WITH choices (facet, value) AS (
    SELECT 'operator', licensee_clean FROM saved_picks
    UNION
    SELECT 'centre', field_centre FROM saved_picks WHERE operator_picked
    UNION
    SELECT 'formation', formation FROM saved_picks WHERE operator_picked AND centre_picked
    UNION
    SELECT 'supplier', supplier FROM saved_picks
    WHERE operator_picked AND centre_picked AND formation_picked
    UNION
    SELECT 'purpose', purpose FROM saved_picks
    WHERE operator_picked AND centre_picked AND formation_picked AND supplier_picked
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value)::INTEGER AS position
FROM choices
WHERE value IS NOT NULL
