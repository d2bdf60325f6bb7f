SELECT date, actual_revenue, rolling_7d_avg, order_count, data_type, forecast_revenue
FROM {{tag_history}}
UNION ALL BY NAME
SELECT * FROM {{linear_growth_forecast}}
