WITH customers AS (
    SELECT
        region,
        customer_id,
        coalesce(sum(sales) FILTER (order_date < window_start), 0) AS earlier,
        coalesce(sum(sales) FILTER (order_date >= window_start), 0) AS later,
        CASE
            WHEN customer_id IS NULL THEN 'guests'
            WHEN bool_and(order_date >= window_start) THEN 'new'
            WHEN bool_and(order_date < window_start) THEN 'lost'
            WHEN later > earlier THEN 'grown'
            WHEN later < earlier THEN 'shrunk'
            ELSE 'steady'
        END AS movement
    FROM order_lines, {{window_bounds}}
    WHERE order_date >= window_end - INTERVAL 12 MONTH
    GROUP BY region, customer_id
)
SELECT
    region,
    movement,
    count(customer_id) AS n_customers,
    sum(earlier)::DECIMAL(28, 2) AS previous_sales,
    sum(later)::DECIMAL(28, 2) AS current_sales,
    sum(later - earlier)::DECIMAL(28, 2) AS change
FROM customers
GROUP BY ALL
