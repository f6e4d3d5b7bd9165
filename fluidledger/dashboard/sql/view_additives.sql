-- uses: view_facts
SELECT * FROM view_facts WHERE purpose IS NOT NULL
