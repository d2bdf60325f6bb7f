SELECT
    column_name,
    position,
    CASE WHEN column_name = 'row_id' THEN 'bigint' ELSE 'string' END AS stored_type,
    n_rows,
    n_missing
FROM {{inspect_raw_sales}}
