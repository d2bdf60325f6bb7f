-- The lines with the last date that a model may learn from.
SELECT *, max(order_date) OVER () - 60 AS cutoff FROM order_lines
