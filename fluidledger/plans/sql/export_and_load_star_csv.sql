-- uses: joined_facts
SELECT well_licence_number, well_name, licensee_clean, geological_pool_name, start_date, start_year,
       count(*) AS fact_rows, count(DISTINCT cas_hmirc) AS chemicals,
       count(DISTINCT supplier) AS suppliers, count(DISTINCT purpose) AS purposes,
       sum(amount)::DOUBLE AS volume
FROM joined_facts
GROUP BY ALL
