WITH calendar AS (
    SELECT
        cutoff,
        unnest(generate_series(cutoff - INTERVAL 6 MONTH, cutoff + 60, INTERVAL 1 DAY))::DATE
            AS order_date
    FROM (SELECT max(order_date) - 60 AS cutoff FROM order_lines)
),
daily AS (
    SELECT
        product_id,
        order_date - cutoff AS step,
        isodow(order_date) AS weekday,
        count(line_id) AS n,
        coalesce(sum(sales), 0) AS y
    FROM (SELECT DISTINCT product_id FROM order_lines WHERE product_id IS NOT NULL)
    CROSS JOIN calendar
    LEFT JOIN order_lines USING (product_id, order_date)
    GROUP BY ALL
),
levels AS (
    SELECT product_id, avg(y) FILTER (n > 0) AS base, avg(y) FILTER (step > -28) AS recent
    FROM daily
    WHERE step <= 0
    GROUP BY ALL
    HAVING sum(n) > 0
),
weekdays AS (SELECT product_id, weekday, avg(y) AS usual FROM daily WHERE step <= 0 GROUP BY ALL),
errors AS (
    SELECT
        product_id,
        sqrt(avg((base * (1 + 3.3e-4 * step) - y) ** 2)) AS growth_rmse,
        sqrt(avg((recent - y) ** 2)) AS recent_rmse,
        sqrt(avg((usual - y) ** 2)) AS weekday_rmse
    FROM daily
    JOIN levels USING (product_id)
    JOIN weekdays USING (product_id, weekday)
    WHERE step > 0
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN growth_rmse <= least(recent_rmse, weekday_rmse) + 1e-9 THEN 'growth'
        WHEN recent_rmse <= weekday_rmse + 1e-9 THEN 'recent'
        ELSE 'weekday'
    END AS best_method
FROM errors
