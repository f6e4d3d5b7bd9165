-- uses: joined_facts, dim_supplier
SELECT supplier_name, supplier_id, count(*) AS fact_rows,
       count(DISTINCT well_licence_number) AS wells, count(DISTINCT licensee_clean) AS operators,
       count(DISTINCT formation) AS formations, sum(amount)::DOUBLE AS volume
FROM dim_supplier JOIN joined_facts ON supplier = supplier_name
GROUP BY ALL
