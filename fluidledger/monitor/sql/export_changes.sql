-- uses: download_row_texts
WITH pairs AS (
    SELECT file_id AS newer, lag(file_id) OVER (ORDER BY file_id) AS older
    FROM (SELECT DISTINCT file_id FROM download_row_texts)
    QUALIFY older IS NOT NULL
), copies AS (
    SELECT newer, older, well_licence_number, content,
           count(*) FILTER (file_id = newer) AS in_newer, count(*) FILTER (file_id = older)
               AS in_older
    FROM pairs JOIN download_row_texts ON file_id IN (newer, older)
    GROUP BY ALL
)
SELECT newer AS file_id, well_licence_number, older AS previous_file_id,
       CASE WHEN sum(in_older) = 0 THEN 'NEW' WHEN sum(in_newer) = 0 THEN 'REMOVED'
            ELSE 'CHANGED' END AS change,
       sum(greatest(in_newer - in_older, 0))::BIGINT AS rows_added,
       sum(greatest(in_older - in_newer, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY newer, older, well_licence_number
HAVING bool_or(in_newer <> in_older)
