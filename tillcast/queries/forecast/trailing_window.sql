SELECT * FROM order_lines WHERE order_date >= (SELECT window_start FROM {{window_bounds}})
