-- uses: null_words
WITH bare AS (
    SELECT row_no, licence_number AS as_listed, replace(licence_number, 'W ', '') AS licence,
           regexp_replace(company_name, '\([^)]*\)', '', 'g') AS company
    FROM licence_list
), trimmed AS (
    SELECT row_no,
           regexp_replace(COLUMNS(* EXCLUDE (row_no)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM bare
)
SELECT ltrim(licence, '0') AS well_licence_number,
       CASE WHEN company NOT IN (FROM null_words) THEN company END AS licensee_clean
FROM trimmed
WHERE as_listed NOT IN (FROM null_words)
QUALIFY row_no = min(row_no) OVER (PARTITION BY ltrim(licence, '0'))
