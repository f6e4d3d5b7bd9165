-- uses: stream_clean_enrich
SELECT component_supplier_name AS supplier_name, delivered_on AS first_delivered_on,
       count(*) AS first_delivery_rows
FROM stream_clean_enrich
WHERE supplier_flag = 'UNMATCHED'
GROUP BY component_supplier_name, delivered_on
QUALIFY delivered_on = min(delivered_on) OVER (PARTITION BY component_supplier_name)
