SELECT
    date_trunc('month', order_date)::DATE AS month,
    region,
    category,
    count(*) AS n_lines,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS monthly_sales
FROM {{merge_line_changes}}
GROUP BY ALL
