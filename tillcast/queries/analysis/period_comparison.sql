WITH monthly AS (
    SELECT
        region,
        category,
        date_trunc('month', order_date)::DATE AS month,
        coalesce(sum(sales), 0)::DECIMAL(28, 2) AS monthly_sales
    FROM order_lines
    GROUP BY ALL
),
compared AS (
    SELECT
        m.*,
        max(o.monthly_sales) FILTER (o.month = m.month - INTERVAL 1 MONTH) AS previous_month_sales,
        max(o.monthly_sales) FILTER (o.month = m.month - INTERVAL 1 YEAR) AS previous_year_sales,
        (sum(o.monthly_sales) FILTER (year(o.month) = year(m.month)))::DECIMAL(28, 2) AS ytd_sales
    FROM monthly AS m
    JOIN monthly AS o ON o.region = m.region AND o.category = m.category AND o.month <= m.month
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN previous_month_sales > 0 THEN monthly_sales / previous_month_sales END AS month_ratio,
    CASE WHEN previous_year_sales > 0 THEN monthly_sales / previous_year_sales END AS year_ratio
FROM compared
