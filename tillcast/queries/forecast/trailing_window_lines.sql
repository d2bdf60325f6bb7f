SELECT lines.* EXCLUDE (booked_at), (window_end - order_date)::INT AS days_before_anchor
FROM {{trailing_window}} AS lines, {{window_bounds}}
