SELECT
    strftime(order_date, '%b %Y') AS month_year,
    category,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS monthly_sales
FROM {{trailing_window}}
GROUP BY ALL
