WITH counts AS (
    SELECT
        column_name,
        position,
        count(row_no) AS n_rows,
        count(row_no) - count(value) AS n_missing,
        CASE
            WHEN column_name IN ('region', 'category', 'segment', 'ship_mode')
                THEN count(DISTINCT value) + (n_missing > 0)::INT
        END AS n_distinct
    FROM {{raw_columns}}
    LEFT JOIN {{raw_cells}} USING (column_name)
    GROUP BY column_name, position
)
SELECT counts.*, amounts.n AS n_numeric, amounts.* EXCLUDE (n), dates.*
FROM counts
LEFT JOIN {{amount_statistics}} AS amounts ON column_name = 'sales'
LEFT JOIN {{profile_date_range}} AS dates ON column_name = 'order_date'
