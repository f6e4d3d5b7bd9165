-- uses: dim_well
SELECT * FROM dim_well WHERE start_year >= 2011
