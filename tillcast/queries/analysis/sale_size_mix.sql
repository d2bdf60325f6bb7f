WITH lines AS (SELECT * FROM order_lines)
SELECT
    year,
    quarter_label,
    segment,
    count(*) FILTER (sale_size = 'Small') AS small_lines,
    count(*) FILTER (sale_size = 'Medium') AS medium_lines,
    count(*) FILTER (sale_size = 'Large') AS large_lines,
    count(*) FILTER (sales IS NULL) AS unpriced_lines,
    coalesce(sum(sales) FILTER (sale_size = 'Small'), 0)::DECIMAL(28, 2) AS small_sales,
    coalesce(sum(sales) FILTER (sale_size = 'Medium'), 0)::DECIMAL(28, 2) AS medium_sales,
    coalesce(sum(sales) FILTER (sale_size = 'Large'), 0)::DECIMAL(28, 2) AS large_sales,
    CASE WHEN sum(sales) > 0 THEN large_sales::DOUBLE / sum(sales) END AS large_share
FROM {{derived_columns}}
GROUP BY year, quarter_label, segment
