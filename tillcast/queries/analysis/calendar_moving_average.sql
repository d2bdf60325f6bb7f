WITH recent AS {{trailing_window}},
daily AS (
    SELECT
        product_id,
        order_date AS date,
        count(line_id) AS n_lines,
        coalesce(sum(sales), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT DISTINCT product_id FROM recent WHERE product_id IS NOT NULL)
    CROSS JOIN {{window_dates}}
    LEFT JOIN recent USING (product_id, order_date)
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER (PARTITION BY product_id ORDER BY date ROWS 6 PRECEDING) AS avg_7_days
FROM daily
