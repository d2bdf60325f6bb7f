-- The days that the revenue model predicts, with their actual and fixed-growth revenue.
WITH bases AS (
    SELECT
        region,
        category,
        cutoff,
        coalesce(sum(sales), 0)::DOUBLE / (cutoff - (cutoff - INTERVAL 6 MONTH)::DATE + 1) AS base
    FROM {{lines_with_cutoff}}
    WHERE order_date BETWEEN cutoff - INTERVAL 6 MONTH AND cutoff
    GROUP BY region, category, cutoff
),
ahead AS (
    SELECT region, category, cutoff + step AS order_date, base * growth AS baseline_revenue
    FROM bases, {{growth_steps}}
)
SELECT
    region,
    category,
    order_date AS date,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS actual_revenue,
    baseline_revenue
FROM ahead
LEFT JOIN order_lines USING (region, category, order_date)
GROUP BY ALL
