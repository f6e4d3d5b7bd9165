-- Text that stands for a missing value.
SELECT unnest([
    '', 'NULL', 'null', 'Null', 'None', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
]) AS word
