-- uses: typed_rows
SELECT * EXCLUDE (origin) FROM typed_rows WHERE origin = 'update'
