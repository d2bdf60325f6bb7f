SELECT
    order_date AS date,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS actual_revenue,
    count(order_id) AS order_count
FROM {{trailing_window}}
GROUP BY ALL
