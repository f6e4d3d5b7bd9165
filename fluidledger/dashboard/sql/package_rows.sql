-- uses: view_additives
SELECT * FROM (
    SELECT *, unnest(['supplier', 'operator']) AS group_kind,
           unnest([supplier, licensee_clean]) AS name
    FROM view_additives
)
WHERE formation IS NOT NULL AND name IS NOT NULL
