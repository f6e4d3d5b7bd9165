-- uses: view_additives, undisclosed_cas
SELECT count(DISTINCT cas_hmirc) AS chemicals,
       count(DISTINCT well_licence_number) FILTER (cas_hmirc = 'Trade Secret')
           AS trade_secret_wells,
       (SELECT chemical FROM view_additives
        WHERE chemical IS NOT NULL AND cas_hmirc NOT IN (FROM undisclosed_cas)
        GROUP BY chemical ORDER BY sum(amount) DESC, chemical LIMIT 1) AS top_chemical
FROM view_additives
