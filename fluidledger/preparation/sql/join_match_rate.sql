-- uses: enrich_disclosures
WITH counts AS (
    SELECT count(*) AS total,
           [count(uwi_display), count(field_name), count(geological_pool_name),
            count(licensee_clean)] AS reached
    FROM enrich_disclosures LEFT JOIN read_well_list ON uwi = uwi_display
)
SELECT *, matched / nullif(total, 0) * 100 AS pct
FROM (
    SELECT unnest(['well_list', 'field_pools', 'formation', 'licence_list']) AS lookup,
           unnest(reached) AS matched, total
    FROM counts
)
