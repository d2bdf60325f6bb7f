SELECT
    count(*) AS n_rows,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
    (round_even(sum(sales)::DOUBLE / count(sales) * 100, 0) / 100)::DECIMAL(18, 2) AS avg_order_value,
    format('${:,.2f}', total_sales::DOUBLE) AS total_label,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    coalesce(list(DISTINCT region ORDER BY region), []) AS regions,
    coalesce(list(DISTINCT category ORDER BY category), []) AS categories
FROM {{clean_sales}}
