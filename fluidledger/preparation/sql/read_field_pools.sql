-- uses: null_words
WITH typed AS (
    SELECT * EXCLUDE (field_code, pool_code),
           TRY_CAST(list_filter([TRY_CAST(regexp_extract(COLUMNS('_code$'),
               '^[\pZ\t-\r\x85]*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)[\pZ\t-\r\x85]*$', 1)
               AS DOUBLE)], lambda code: code = floor(code))[1] AS INTEGER)
    FROM field_pools
)
SELECT field_code, pool_code,
       CASE WHEN field_name NOT IN (FROM null_words) THEN field_name END AS field_name,
       CASE WHEN production_pool_name NOT IN (FROM null_words) THEN production_pool_name END
           AS production_pool_name,
       CASE WHEN geological_pool_name NOT IN (FROM null_words) THEN geological_pool_name END
           AS geological_pool_name
FROM typed
WHERE field_code IS NOT NULL AND pool_code IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY field_code, pool_code)
