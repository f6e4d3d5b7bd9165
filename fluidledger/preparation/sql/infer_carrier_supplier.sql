-- uses: clean_disclosure_rows, canonicalize_suppliers
WITH carriers AS (
    SELECT well_licence_number, count(*) AS carrier_rows
    FROM clean_disclosure_rows
    WHERE component_type = 'Carrier Fluid'
    GROUP BY ALL
), tallies AS (
    SELECT well_licence_number, component_supplier_name_clean AS supplier, count(*) AS votes
    FROM clean_disclosure_rows JOIN canonicalize_suppliers USING (component_supplier_name)
    WHERE component_type IS DISTINCT FROM 'Carrier Fluid'
    GROUP BY ALL
)
SELECT well_licence_number, carrier_rows, count(supplier) AS suppliers,
       first(supplier ORDER BY votes DESC, supplier) AS carrier_fluid_supplier_inferred,
       CASE WHEN count(supplier) = 1 THEN 'HIGH' WHEN count(supplier) > 1 THEN 'LOW' END
           AS carrier_fluid_supplier_confidence
FROM carriers LEFT JOIN tallies USING (well_licence_number)
GROUP BY well_licence_number, carrier_rows
