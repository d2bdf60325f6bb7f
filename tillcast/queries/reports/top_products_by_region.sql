WITH products AS (
    SELECT
        region,
        category,
        product_id,
        coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
        count(*) AS n_lines,
        sum(sum(sales)) OVER (PARTITION BY region, category) AS group_sales
    FROM {{trailing_window}}
    GROUP BY region, category, product_id
)
SELECT
    region,
    category,
    (row_number() OVER (
        PARTITION BY region, category ORDER BY total_sales DESC, product_id
    ))::INT AS position,
    product_id,
    total_sales,
    n_lines,
    CASE WHEN group_sales > 0 THEN total_sales::DOUBLE / group_sales END AS sales_share
FROM products
WHERE product_id IS NOT NULL
QUALIFY position <= 10
