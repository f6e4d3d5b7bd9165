-- uses: null_words
-- The data rows of the export and of the deliveries, as tidy text.
WITH raw AS (
    SELECT 'base' AS origin, * FROM disclosures
    UNION ALL BY NAME
    SELECT 'update' AS origin, * FROM disclosure_updates
), spaced AS (
    SELECT origin, row_no, delivered_on,
           trim(regexp_replace(COLUMNS(* EXCLUDE (origin, row_no, delivered_on)),
                               '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')
    FROM raw
), nulled AS (
    SELECT origin, row_no, delivered_on,
           list_filter([COLUMNS(* EXCLUDE (origin, row_no, delivered_on, words))],
                       lambda text: NOT list_contains(words, text))[1]
    FROM (SELECT *, (SELECT list(word) FROM null_words) AS words FROM spaced)
)
SELECT * FROM nulled WHERE regexp_full_match(well_licence_number, '[0-9]+')
