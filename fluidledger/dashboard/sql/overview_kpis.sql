-- uses: view_facts
SELECT count(DISTINCT well_licence_number) AS wells, count(*) AS disclosures,
       coalesce(sum(amount), 0)::DOUBLE AS volume, count(DISTINCT licensee_clean) AS operators,
       count(DISTINCT cas_hmirc) AS chemicals, count(DISTINCT supplier) AS suppliers,
       count(DISTINCT purpose) AS purposes
FROM view_facts
