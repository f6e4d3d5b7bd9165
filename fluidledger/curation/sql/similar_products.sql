-- uses: ingest_clean, undisclosed_cas
WITH listings AS (
    SELECT component_supplier_name_clean AS supplier, component_trade_name AS product, cas_hmirc,
           well_licence_number,
           count(DISTINCT well_licence_number) OVER (PARTITION BY supplier, product) AS all_wells
    FROM ingest_clean
    WHERE additive_purpose IS NOT NULL AND supplier IS NOT NULL AND product IS NOT NULL
), blends AS (
    SELECT supplier, product, cas_hmirc, count(*) OVER (PARTITION BY supplier, product) AS size
    FROM listings
    WHERE cas_hmirc NOT IN (FROM undisclosed_cas)
    GROUP BY supplier, product, cas_hmirc
    HAVING 2 * count(DISTINCT well_licence_number) >= max(all_wells)
    QUALIFY size >= 4
)
SELECT a.supplier AS supplier_a, a.product AS product_a, b.supplier AS supplier_b,
       b.product AS product_b, count(*)::INTEGER AS shared,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM blends a JOIN blends b USING (cas_hmirc)
WHERE (a.supplier, a.product) < (b.supplier, b.product)
GROUP BY ALL
HAVING 5 * count(*) >= 4 * (max(a.size + b.size) - count(*))
