SELECT
    region,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
    count(sales) AS order_count,
    (round_even(sum(sales)::DOUBLE / count(sales) * 100, 0) / 100)::DECIMAL(18, 2) AS avg_order_value,
    (row_number() OVER (ORDER BY total_sales DESC, region))::INT AS position
FROM {{trailing_window}}
GROUP BY region
