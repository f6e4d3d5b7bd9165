-- uses: ingest_clean, undisclosed_cas
SELECT (SELECT count(*) FROM disclosures) AS raw_rows,
       count(*) AS clean_rows,
       (SELECT count(*) FROM disclosures) - count(*) AS dropped_rows,
       count(*) FILTER (component_supplier_name IS NOT NULL AND supplier_flag IS NULL)
           AS supplier_matched,
       count(*) FILTER (supplier_flag = 'UNMATCHED') AS supplier_unmatched,
       count(*) FILTER (disclosed) AS disclosed_cas_rows,
       count(ingredient_name) FILTER (disclosed IS NOT TRUE) AS fallback_name_rows,
       count(*) FILTER (ingredient_name_clean IS NULL) AS null_name_rows,
       count(*) FILTER (carrier) AS carrier_rows,
       count(*) FILTER (carrier AND confidence = 'HIGH') AS carrier_high,
       count(*) FILTER (carrier AND confidence = 'LOW') AS carrier_low,
       count(*) FILTER (carrier AND confidence IS NULL) AS carrier_unknown
FROM (
    SELECT *, cas_hmirc NOT IN (FROM undisclosed_cas) AS disclosed,
           component_type = 'Carrier Fluid' AS carrier,
           carrier_fluid_supplier_confidence AS confidence
    FROM ingest_clean
)
