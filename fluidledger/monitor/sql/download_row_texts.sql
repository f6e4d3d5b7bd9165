-- uses: download_rows
-- Each data row as one text, in which a line break parts the fields and nothing stands for null.
SELECT file_id, ltrim(regexp_extract(well_licence_number, '[0-9]+'), '0') AS well_licence_number,
       array_to_string(list_transform(list_value(*COLUMNS(* EXCLUDE (file_id, line_no))),
                                      lambda cell: coalesce(cell, '')), chr(10)) AS content
FROM download_rows
