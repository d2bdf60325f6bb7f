WITH versions AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month,
        sales,
        month + INTERVAL 1 MONTH AS month_end,
        valid_from < month_end AND coalesce(valid_to >= month_end, true) AS reported,
        valid_to IS NULL AS live
    FROM {{line_version_history}}
)
SELECT
    month,
    count(*) FILTER (reported) AS reported_lines,
    coalesce(sum(sales) FILTER (reported), 0)::DECIMAL(28, 2) AS reported_sales,
    count(*) FILTER (live) AS current_lines,
    coalesce(sum(sales) FILTER (live), 0)::DECIMAL(28, 2) AS current_sales,
    (current_sales - reported_sales)::DECIMAL(28, 2) AS restatement
FROM versions
WHERE reported OR live
GROUP BY month
