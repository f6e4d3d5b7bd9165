-- uses: view_additives
SELECT * FROM view_additives
WHERE purpose = (
    SELECT purpose FROM view_additives ORDER BY purpose <> 'Friction Reducer', purpose LIMIT 1
)
