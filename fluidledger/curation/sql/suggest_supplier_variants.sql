-- uses: canonicalize_suppliers, supplier_entries
-- DuckDB measures distance in bytes. The names are upper case, so each non-ASCII character of a
-- pair can be swapped for a lower-case letter first.
WITH names AS (
    SELECT component_supplier_name AS supplier_name, row_count
    FROM canonicalize_suppliers WHERE supplier_flag = 'UNMATCHED'
), measured AS (
    SELECT supplier_name, "variant", canonical,
           array_to_string(list_sort(list_distinct(
               regexp_extract_all(supplier_name || "variant", '[^\x00-\x7f]'))), '') AS wide,
           'abcdefghijklmnopqrstuvwxyz' AS narrow,
           levenshtein(translate(supplier_name, wide, narrow),
                       translate("variant", wide, narrow))::INTEGER AS distance
    FROM names JOIN supplier_entries
        ON length("variant") BETWEEN length(supplier_name) / 2 AND length(supplier_name) * 2
), closest AS (
    SELECT * FROM measured
    WHERE 5 * distance <= greatest(length(supplier_name), length("variant"))
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY distance, "variant") = 1
)
SELECT supplier_name, row_count, "variant", canonical AS suggested_canonical, distance
FROM names LEFT JOIN closest USING (supplier_name)
