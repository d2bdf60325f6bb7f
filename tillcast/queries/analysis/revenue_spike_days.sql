WITH daily AS (
    SELECT region, category, order_date AS date, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS revenue
    FROM order_lines
    GROUP BY ALL
)
SELECT
    *,
    avg(revenue) OVER earlier AS baseline_mean,
    stddev_samp(revenue) OVER earlier AS baseline_std,
    (revenue - baseline_mean) / baseline_std AS z_score
FROM daily
WINDOW earlier AS (
    PARTITION BY region, category ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 28 AND min(revenue) OVER earlier < max(revenue) OVER earlier
    AND abs(z_score) > 3
