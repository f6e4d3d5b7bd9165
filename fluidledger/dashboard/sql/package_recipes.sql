-- uses: packages_all_formations
SELECT group_kind, name, additive_purpose, product, avg_per_well, purpose_total, position
FROM packages_all_formations
WHERE formation = 'KELVORN'
