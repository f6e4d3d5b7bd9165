-- uses: canonicalize_suppliers
SELECT DISTINCT component_supplier_name_clean AS supplier_name,
       dense_rank() OVER (ORDER BY component_supplier_name_clean) AS supplier_id
FROM canonicalize_suppliers
