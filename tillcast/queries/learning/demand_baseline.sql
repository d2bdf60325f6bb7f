-- The products that the demand model predicts, with their lines before and after the cutoff.
SELECT
    product_id,
    count(*) FILTER (order_date BETWEEN cutoff - 59 AND cutoff) AS baseline_lines,
    count(*) FILTER (order_date > cutoff) AS actual_lines
FROM {{lines_with_cutoff}}
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING bool_or(order_date <= cutoff)
