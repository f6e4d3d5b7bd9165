-- uses: view_facts, supplier_ranking
SELECT count(DISTINCT supplier) AS suppliers, count(DISTINCT product) AS products,
       (SELECT supplier FROM supplier_ranking WHERE rank = 1) AS top_supplier
FROM view_facts
