-- uses: normalize_amounts, undisclosed_cas
SELECT supplier, year, count(*) AS additive_rows, count(*) FILTER (withheld) AS undisclosed_rows,
       count(DISTINCT well_licence_number) FILTER (withheld) AS undisclosed_wells,
       sum(amount)::DOUBLE AS volume,
       CASE WHEN volume > 0 THEN coalesce(sum(amount) FILTER (withheld),
       0)::DOUBLE / volume * 100 END
           AS undisclosed_pct
FROM (
    SELECT *, component_supplier_name_clean AS supplier, start_year AS year,
           cas_hmirc IN (FROM undisclosed_cas) AS withheld,
           coalesce(normalized_pumped_amount, 0)::DECIMAL(38, 6) AS amount
    FROM normalize_amounts
)
WHERE additive_purpose IS NOT NULL AND supplier IS NOT NULL AND year IS NOT NULL
GROUP BY supplier, year
