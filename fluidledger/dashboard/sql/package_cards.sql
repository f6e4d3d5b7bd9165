-- uses: formation_cards
SELECT * EXCLUDE (formation) FROM formation_cards WHERE formation = 'KELVORN'
