-- uses: null_words
WITH split AS (
    SELECT row_no, string_split(line, chr(9)) AS fields,
           fields[1] AS uwi_display, fields[5] AS field_code, fields[6] AS pool_code
    FROM well_list
), typed AS (
    SELECT row_no, uwi_display,
           TRY_CAST(list_filter([TRY_CAST(regexp_extract(COLUMNS('_code$'),
               '^[\pZ\t-\r\x85]*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)[\pZ\t-\r\x85]*$', 1)
               AS DOUBLE)], lambda code: code = floor(code))[1] AS INTEGER)
    FROM split
    WHERE len(fields) <= 8 AND uwi_display NOT IN (FROM null_words)
)
SELECT uwi_display, field_code, pool_code
FROM typed
WHERE field_code > 0
QUALIFY row_no = min(row_no) OVER (PARTITION BY uwi_display)
