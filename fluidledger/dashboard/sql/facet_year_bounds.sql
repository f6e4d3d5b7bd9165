-- uses: dim_well
SELECT min(start_year) AS year_min, max(start_year) AS year_max,
       min(greatest(start_year, 2011)) AS default_start
FROM dim_well
WHERE start_year IS NOT NULL
