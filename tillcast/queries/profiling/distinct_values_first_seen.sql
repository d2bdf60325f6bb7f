SELECT
    column_name,
    (row_number() OVER (
        PARTITION BY column_name ORDER BY min(row_no), value NULLS FIRST
    ))::INT AS position,
    value,
    min(row_no) AS first_row_id,
    count(*) AS n_rows
FROM {{raw_cells}}
WHERE column_name IN ('region', 'category', 'segment', 'ship_mode')
GROUP BY column_name, value
