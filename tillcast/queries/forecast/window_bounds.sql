-- The six months that end on the latest order date.
SELECT (max(order_date) - INTERVAL 6 MONTH)::DATE AS window_start, max(order_date) AS window_end
FROM order_lines
