-- uses: search_hits
SELECT term, row_no, well_licence_number, cas_hmirc, chemical, additive_purpose,
       component_supplier_name_clean, normalized_pumped_amount
FROM search_hits
