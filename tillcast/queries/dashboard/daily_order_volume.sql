SELECT date, order_count FROM {{daily_revenue}}
