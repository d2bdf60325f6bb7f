-- What the customer segments are learned from.
SELECT
    customer_id,
    ((SELECT max(order_date) FROM order_lines) - max(order_date))::INT AS recency_days,
    count(DISTINCT order_date)::INT AS n_days,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
FROM order_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
