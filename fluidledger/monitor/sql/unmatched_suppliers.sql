-- uses: download_rows, supplier_map_rows
SELECT file_id, upper(name) AS supplier_name, count(*) AS row_count
FROM (
    SELECT file_id,
           regexp_replace(component_supplier_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               AS name
    FROM download_rows
)
ANTI JOIN (SELECT unnest(["variant", canonical]) AS known FROM supplier_map_rows)
       ON known = upper(name)
WHERE name NOT IN (FROM null_words)
GROUP BY ALL
