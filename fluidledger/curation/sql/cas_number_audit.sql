-- uses: clean_disclosure_rows, undisclosed_cas
WITH used AS (
    SELECT cas_hmirc, count(*) AS row_count, count(DISTINCT well_licence_number) AS wells,
           regexp_replace(ltrim(cas_hmirc, '0'), '[\p{Pd} ._/]+', '-', 'g') AS regrouped,
           regexp_replace(cas_hmirc, '^0*([1-9]\d{1,6})(\d\d)(\d)$', '\1-\2-\3') AS hyphenated
    FROM clean_disclosure_rows
    WHERE cas_hmirc NOT IN (FROM undisclosed_cas)
    GROUP BY cas_hmirc
), recognized AS (
    SELECT *, CASE WHEN regexp_full_match(regrouped, '\d{2,7}-\d\d-\d') THEN regrouped
                   WHEN hyphenated <> cas_hmirc AND hyphenated IN (SELECT cas_hmirc FROM used)
                       THEN hyphenated END AS formatted
    FROM used
), judged AS (
    SELECT *, replace(formatted, '-', '') AS digits,
           list_sum(list_transform(range(1, length(digits)),
               lambda place: place * TRY_CAST(reverse(digits)[place + 1] AS INTEGER))) % 10 AS due,
           CASE WHEN formatted IS NULL THEN 'NOT_A_CAS'
                WHEN due::VARCHAR <> digits[-1] THEN 'BAD_CHECK_DIGIT'
                WHEN formatted <> cas_hmirc THEN 'MISFORMATTED' END AS problem
    FROM recognized
)
SELECT cas_hmirc, problem, if(problem = 'MISFORMATTED', formatted, NULL) AS repaired, row_count,
       wells
FROM judged
WHERE problem IS NOT NULL
