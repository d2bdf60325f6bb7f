WITH customers AS (
    SELECT customer_id, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    row_number() OVER ranking AS position,
    total_sales,
    (sum(total_sales) OVER ranking)::DECIMAL(28, 2) AS running_sales,
    CASE
        WHEN sum(total_sales) OVER () > 0 THEN running_sales::DOUBLE / sum(total_sales) OVER ()
    END AS running_share
FROM customers
WINDOW ranking AS (ORDER BY total_sales DESC, customer_id)
