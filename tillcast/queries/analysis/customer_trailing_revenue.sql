WITH daily AS (
    SELECT customer_id, order_date, count(*) AS n, coalesce(sum(sales), 0) AS revenue
    FROM order_lines
    GROUP BY ALL
),
looking_back AS (
    SELECT
        customer_id,
        order_date,
        (sum(n) OVER half_year)::BIGINT AS trailing_lines,
        (sum(revenue) OVER half_year)::DECIMAL(28, 2) AS trailing_sales,
        (order_date - lag(order_date) OVER half_year)::INT AS days_since_previous
    FROM daily
    WINDOW half_year AS (
        PARTITION BY customer_id ORDER BY order_date RANGE INTERVAL 6 MONTH PRECEDING
    )
)
SELECT line_id, looking_back.* FROM order_lines JOIN looking_back USING (customer_id, order_date)
