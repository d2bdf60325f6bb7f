SELECT line_id, order_date, ship_date, (ship_date - order_date)::INT AS shipping_days
FROM order_lines
