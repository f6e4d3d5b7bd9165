-- uses: link_production_volumes, dim_well, ingest_clean
WITH jobs AS (
    SELECT well_licence_number, linked.start_date, geological_pool_name AS formation,
           oil_m3::VARCHAR::DECIMAL(38, 19) AS oil, gas_e3m3::VARCHAR::DECIMAL(38, 19) AS gas
    FROM link_production_volumes AS linked JOIN dim_well USING (well_licence_number)
    WHERE reported_months = 12 AND geological_pool_name IS NOT NULL
), uses AS (
    SELECT DISTINCT well_licence_number, start_date, formation, true AS used,
           unnest(['purpose', 'supplier', 'product']) AS kind,
           unnest([additive_purpose, component_supplier_name_clean, component_trade_name]) AS name
    FROM ingest_clean JOIN jobs USING (well_licence_number, start_date)
    WHERE additive_purpose IS NOT NULL
), sides AS (
    SELECT formation, kind, name, oil, gas, used IS NOT NULL AS used
    FROM (SELECT DISTINCT formation, kind, name FROM uses WHERE name IS NOT NULL)
    JOIN jobs USING (formation)
    LEFT JOIN uses USING (formation, kind, name, well_licence_number, start_date)
)
SELECT formation, kind, name, count(*) FILTER (used) AS jobs, count(*) FILTER (NOT used) AS other_jobs,
       (sum(oil) FILTER (used))::VARCHAR::DOUBLE / count(oil) FILTER (used) AS oil_mean,
       (quantile_disc(oil, 0.5) FILTER (used) - quantile_disc(-oil, 0.5) FILTER (used))
           ::VARCHAR::DOUBLE / 2 AS oil_median,
       (sum(gas) FILTER (used))::VARCHAR::DOUBLE / count(gas) FILTER (used) AS gas_mean,
       (quantile_disc(gas, 0.5) FILTER (used) - quantile_disc(-gas, 0.5) FILTER (used))
           ::VARCHAR::DOUBLE / 2 AS gas_median,
       (sum(oil) FILTER (NOT used))::VARCHAR::DOUBLE / count(oil) FILTER (NOT used) AS other_oil_mean,
       (sum(gas) FILTER (NOT used))::VARCHAR::DOUBLE / count(gas) FILTER (NOT used) AS other_gas_mean
FROM sides
GROUP BY ALL
