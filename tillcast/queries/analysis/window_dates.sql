-- Every calendar date of the six-month window.
SELECT unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS order_date
FROM {{window_bounds}}
