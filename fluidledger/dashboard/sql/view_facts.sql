-- uses: joined_facts
SELECT * FROM joined_facts WHERE start_year >= 2011
