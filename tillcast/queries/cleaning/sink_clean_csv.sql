WITH lines AS (SELECT * FROM order_lines)
SELECT * FROM {{derived_columns}}
