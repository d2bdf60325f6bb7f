-- The rows of `lines`, which the including query defines, with the eleven derived columns.
SELECT
    *,
    year(order_date)::INT AS year,
    month(order_date)::INT AS month_num,
    strftime(order_date, '%b') AS month_name,
    quarter(order_date)::INT AS quarter,
    'Q' || quarter(order_date) AS quarter_label,
    week(order_date)::INT AS week_num,
    dayname(order_date) AS day_name,
    isodow(order_date) > 5 AS is_weekend,
    (ship_date - order_date)::INT AS shipping_days,
    CASE WHEN sales < 50 THEN 'Small' WHEN sales < 300 THEN 'Medium' ELSE 'Large' END AS sale_size,
    strftime(order_date, '%b %Y') AS month_year
FROM lines
