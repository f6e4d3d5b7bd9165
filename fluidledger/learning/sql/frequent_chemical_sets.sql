-- uses: clean_disclosure_rows, undisclosed_cas
-- Each frequent set, with the list of its jobs, is extended by every later frequent chemical.
WITH RECURSIVE uses AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY well_licence_number, start_date) AS job, cas_hmirc
    FROM clean_disclosure_rows
    WHERE additive_purpose IS NOT NULL AND cas_hmirc NOT IN (FROM undisclosed_cas)
), singles AS (
    SELECT * FROM (
        SELECT cas_hmirc, list(job) AS holders, (SELECT max(job) FROM uses) AS all_jobs
        FROM uses GROUP BY cas_hmirc
    )
    WHERE len(holders) >= greatest(20, all_jobs / 50)
), combined AS (
    SELECT [cas_hmirc] AS members, holders, all_jobs FROM singles
    UNION ALL
    SELECT * FROM (
        SELECT list_append(members, cas_hmirc) AS members,
               list_intersect(c.holders, s.holders) AS holders, s.all_jobs
        FROM combined c JOIN singles s ON cas_hmirc > members[-1]
    )
    WHERE len(holders) >= greatest(20, all_jobs / 50)
)
SELECT array_to_string(members, ' + ') AS cas_set, len(members)::INTEGER AS set_size,
       len(holders) AS jobs, len(holders) / all_jobs AS support
FROM combined
WHERE len(members) >= 2
