-- uses: null_words
SELECT row_no,
       CASE WHEN "variant" NOT IN (FROM null_words) THEN upper("variant") END AS "variant",
       CASE WHEN canonical NOT IN (FROM null_words) THEN upper(canonical) END AS canonical
FROM (
    SELECT row_no,
           regexp_replace(COLUMNS(* EXCLUDE (row_no)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM supplier_map
)
