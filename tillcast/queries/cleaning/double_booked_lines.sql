SELECT
    first(line_id ORDER BY booked_at, line_id) AS first_line_id,
    order_id,
    order_date,
    sales,
    count(*) AS n_lines,
    (sales::DECIMAL(28, 2) * (count(*) - 1)::INT)::DECIMAL(28, 2) AS excess_sales
FROM order_lines
GROUP BY
    order_id, order_date, ship_date, ship_mode, customer_id, segment, region, product_id, category,
    sub_category, sales
HAVING count(*) > 1
