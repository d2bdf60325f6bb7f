WITH kept AS {{filter_date_range}},
points (range_id, series, date, value) AS (
    SELECT range_id, 'daily_revenue', date, actual_revenue FROM kept
    UNION ALL
    SELECT range_id, 'moving_average', date, rolling_7d_avg FROM kept
    UNION ALL
    SELECT range_id, 'daily_orders', date, order_count FROM kept
    UNION ALL
    SELECT range_id, 'forecast', date, forecast_revenue
    FROM dashboard_ranges, {{linear_growth_forecast}}
)
SELECT *, (SELECT max(order_date) FROM order_lines) AS boundary_date FROM points
