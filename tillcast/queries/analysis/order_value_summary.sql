WITH whole_orders AS (
    SELECT min(order_date) AS first_date, count(*) AS n, coalesce(sum(sales), 0) AS value
    FROM order_lines
    WHERE order_id <> 'PENDING'
    GROUP BY order_id
)
SELECT
    date_trunc('month', first_date)::DATE AS month,
    count(*) AS n_orders,
    sum(n)::BIGINT AS n_lines,
    sum(value)::DECIMAL(28, 2) AS total_sales,
    sum(value)::DOUBLE / count(*) AS avg_order_value,
    median(value::DOUBLE) AS median_order_value,
    max(n) AS max_order_lines
FROM whole_orders
GROUP BY ALL
