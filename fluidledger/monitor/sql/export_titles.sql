-- The titles of a sound header, numbered in order.
SELECT unnest(range(1, 25)) AS expected_place, unnest([
    'Well Licence Number', 'Last Submission Date', 'Licensee', 'Field Centre', 'UWI', 'Well Name',
    'Number of Stages', 'Bottom Hole Latitude', 'Bottom Hole Longitude', 'Production Fluid Type',
    'Max True Vertical Depth', 'Total Water Volume', 'Start Date', 'End Date', 'Component Type',
    'Component Trade Name', 'Component Quantity UOM', 'Total Component Volume or Weight',
    'Component Supplier Name', 'Additive Purpose', 'Ingredient Name', 'CAS # HMIRC #',
    'Concentration Component', 'Concentration HFF'
]) AS title
