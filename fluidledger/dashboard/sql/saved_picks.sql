-- uses: joined_facts
-- Each fact row with whether it passes each of the saved picks.
SELECT *,
       licensee_clean IN ('Orvanth Energy Ltd.', 'Quillmarr Resources Inc.') AS operator_picked,
       field_centre IN ('Askerholt', 'Brindlemarr') AS centre_picked,
       formation IN ('KELVORN', 'MARROWICK') AS formation_picked,
       supplier IN ('VANTHORP WELL SERVICES', 'ISKARRA PUMPING LTD.') AS supplier_picked,
       purpose IN ('Friction Reducer', 'Gel Splitter') AS purpose_picked
FROM joined_facts
