-- The lines whose amounts are estimated, with the mean of their category.
SELECT
    line_id,
    sales,
    coalesce(
        avg(sales) FILTER (order_date <= cutoff) OVER (PARTITION BY category),
        avg(sales) FILTER (order_date <= cutoff) OVER ()
    ) AS baseline_sales
FROM {{lines_with_cutoff}}
QUALIFY (order_date > cutoff OR sales IS NULL) AND baseline_sales IS NOT NULL
