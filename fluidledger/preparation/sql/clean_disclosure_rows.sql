-- uses: typed_rows
SELECT * EXCLUDE (origin, delivered_on) FROM typed_rows WHERE origin = 'base'
