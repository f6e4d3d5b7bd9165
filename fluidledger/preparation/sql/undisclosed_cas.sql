-- What stands in the CAS field when the chemical's identity is withheld.
SELECT unnest(['Trade Secret', 'trade secret', 'Not Available', 'not available']) AS cas_hmirc
