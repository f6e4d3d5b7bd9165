-- uses: view_additives
SELECT *
FROM (SELECT unnest(['Velmanol', '(2-', '32-74', 'Secret', 'no such thing']) AS term)
JOIN view_additives ON contains(ingredient_name_clean, lower(term)) OR contains(cas_hmirc, term)
