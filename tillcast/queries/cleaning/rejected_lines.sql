WITH row_sets AS {{equal_row_sets}},
removed (row_id, reason, faulty_columns, n) AS (
    SELECT
        row_id,
        'bad_date',
        concat_ws(
            ',',
            CASE WHEN bad_order_date THEN 'order_date' END,
            CASE WHEN bad_ship_date THEN 'ship_date' END
        ),
        1
    FROM {{parsed_text}}
    WHERE bad_order_date OR bad_ship_date
    UNION ALL
    SELECT row_id, 'duplicate', '', copies - 1 FROM row_sets WHERE copies > 1
    UNION ALL
    SELECT row_id, 'incomplete', lacking, 1 FROM row_sets WHERE lacking <> ''
)
SELECT row_id, reason, faulty_columns, sum(n)::BIGINT AS n_rows FROM removed GROUP BY ALL
