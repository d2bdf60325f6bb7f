WITH figures (report, n_rows, sales, orders) AS (
    SELECT 'window_lines', count(*), sum(sales), count(*) FROM {{trailing_window}}
    UNION ALL
    SELECT 'history', count(*), sum(actual_revenue), coalesce(sum(order_count), 0)
    FROM {{daily_revenue}}
    UNION ALL
    SELECT 'timeline', count(*), sum(actual_revenue), coalesce(sum(order_count), 0)
    FROM {{sales_forecast}}
    UNION ALL
    SELECT 'monthly_category_sales', count(*), sum(monthly_sales), NULL
    FROM {{monthly_category_sales}}
    UNION ALL
    SELECT 'region_summary', count(*), sum(total_sales), coalesce(sum(order_count), 0)
    FROM {{region_summary}}
)
SELECT
    report,
    n_rows,
    coalesce(sales, 0)::DECIMAL(28, 2) AS total_sales,
    orders::BIGINT AS order_count,
    total_sales = (SELECT coalesce(sales, 0) FROM figures WHERE report = 'window_lines') AS agrees
FROM figures
