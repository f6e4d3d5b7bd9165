-- uses: rows_below_headers
SELECT * EXCLUDE (header_line, is_found) FROM rows_below_headers WHERE is_found
