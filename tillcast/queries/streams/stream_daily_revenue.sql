SELECT
    order_date AS date,
    region,
    coalesce(sum(sales) FILTER (NOT late), 0)::DECIMAL(28, 2) AS actual_revenue,
    count(order_id) FILTER (NOT late) AS order_count,
    count(*) FILTER (late) AS late_lines,
    coalesce(sum(sales) FILTER (late), 0)::DECIMAL(28, 2) AS late_revenue
FROM (SELECT *, booked_at::DATE - order_date > 7 AS late FROM order_lines)
GROUP BY ALL
