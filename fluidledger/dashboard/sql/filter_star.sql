-- uses: saved_picks
SELECT state, well_licence_number, count(*) FILTER (kept) AS fact_rows,
       coalesce(sum(amount) FILTER (kept), 0)::DOUBLE AS volume
FROM (
    SELECT 'area' AS state, true AS kept, * FROM saved_picks
    WHERE start_year BETWEEN 2012 AND 2024 AND operator_picked AND centre_picked AND formation_picked
    UNION ALL
    SELECT 'supply', supplier_picked AND purpose_picked, * FROM saved_picks
    WHERE start_year BETWEEN 2011 AND 2025
    UNION ALL
    SELECT 'package', supplier_picked, * FROM saved_picks
    WHERE start_year BETWEEN 2011 AND 2025 AND formation = 'KELVORN'
)
GROUP BY ALL
