WITH lines AS (SELECT line_id, order_date, sales, ship_date FROM order_lines)
SELECT * EXCLUDE (ship_date) FROM {{derived_columns}}
