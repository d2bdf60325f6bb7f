-- One row per line and label column.
SELECT column_name, value, order_date, sales
FROM order_lines
UNPIVOT INCLUDE NULLS (value FOR column_name IN (region, category, segment, ship_mode))
