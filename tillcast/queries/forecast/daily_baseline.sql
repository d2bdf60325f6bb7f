SELECT
    max(date) AS anchor_date,
    sum(actual_revenue)::DOUBLE / count(*) AS avg_daily_revenue,
    sum(order_count)::DOUBLE / count(*) AS avg_daily_orders
FROM {{daily_revenue}}
HAVING count(*) > 0
