SELECT
    category,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
    (row_number() OVER (ORDER BY total_sales, category))::INT AS position,
    format('${:,}', round_even(total_sales::DOUBLE, 0)::BIGINT) AS dollar_label,
    format('${}K', round_even(total_sales::DOUBLE / 1000, 0)::BIGINT) AS thousands_label
FROM order_lines
GROUP BY category
