-- uses: supplier_map_rows
SELECT "variant", canonical
FROM supplier_map_rows
WHERE "variant" IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY "variant") AND canonical IS NOT NULL
