SELECT
    grouping(month, region, category, segment)::INT AS rolled_up,
    month,
    region,
    category,
    segment,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
    count(*) AS n_lines,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_lines)
GROUP BY CUBE (month, region, category, segment)
HAVING count(*) > 0
