-- One row per raw row and column, with missing values as null.
SELECT row_no, column_name, value
FROM (SELECT row_id AS row_no, * REPLACE (row_id::VARCHAR AS row_id) FROM {{present_text}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
