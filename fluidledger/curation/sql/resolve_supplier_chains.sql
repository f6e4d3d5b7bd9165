-- uses: canonicalize_suppliers, supplier_entries
WITH RECURSIVE walks AS (
    SELECT component_supplier_name AS supplier_name, row_count, component_supplier_name AS here,
           []::VARCHAR[] AS passed
    FROM canonicalize_suppliers
    UNION ALL
    SELECT supplier_name, row_count, canonical, list_append(passed, here)
    FROM walks JOIN supplier_entries ON "variant" = here AND canonical <> "variant"
    WHERE NOT list_contains(passed, here)
), ends AS (
    SELECT *, list_contains(passed, here) AS cyclic FROM walks
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY len(passed) DESC) = 1
)
SELECT supplier_name, row_count,
       if(cyclic, list_min(passed[list_position(passed, here):]), here) AS final_name,
       if(cyclic, NULL, len(passed))::INTEGER AS hops, cyclic
FROM ends
