WITH history AS {{rolling_average}},
points (series, date, value) AS (
    SELECT 'daily_revenue', date, actual_revenue FROM history
    UNION ALL
    SELECT 'moving_average', date, rolling_7d_avg FROM history
    UNION ALL
    SELECT 'forecast', date, forecast_revenue FROM {{linear_growth_forecast}}
)
SELECT *, (SELECT max(order_date) FROM order_lines) AS boundary_date FROM points
