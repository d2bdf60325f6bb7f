WITH selling_days AS (
    SELECT
        product_id,
        order_date,
        sum(sales)::DOUBLE AS size,
        (order_date - lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date))::DOUBLE AS gap
    FROM order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id, order_date
    HAVING sum(sales) > 0
),
histories AS (
    SELECT
        product_id,
        count(*)::INT AS n_days,
        max(order_date) AS last_date,
        list(size ORDER BY order_date) AS sizes,
        list(gap ORDER BY order_date) FILTER (gap IS NOT NULL) AS gaps
    FROM selling_days
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    * EXCLUDE (sizes, gaps),
    list_reduce(sizes, lambda smoothed, latest: 0.9 * smoothed + 0.1 * latest) AS smoothed_size,
    list_reduce(gaps, lambda smoothed, latest: 0.9 * smoothed + 0.1 * latest) AS smoothed_gap,
    60 * smoothed_size / smoothed_gap AS forecast_total
FROM histories
