-- uses: ingest_clean
SELECT cas_hmirc, ingredient_name_clean, ingredient_name,
       array_to_string(list_transform(
           regexp_extract_all(ingredient_name_clean,
           '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: if(regexp_matches(run, '^\p{Ll}'), upper(run[1]) || run[2:], run)
       ), '') AS ingredient_name_display
FROM ingest_clean
WHERE cas_hmirc IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY cas_hmirc)
