WITH daily AS (
    SELECT
        region,
        category,
        order_date AS date,
        coalesce(sum(sales), 0)::DECIMAL(28, 2) AS actual_revenue,
        count(order_id) AS order_count
    FROM {{trailing_window}}
    GROUP BY ALL
),
bases AS (
    SELECT region, category, sum(actual_revenue)::DOUBLE / count(*) AS base FROM daily GROUP BY ALL
)
SELECT
    * EXCLUDE (order_count),
    (
        round_even((sum(actual_revenue) OVER week)::DOUBLE / count(*) OVER week * 100, 0) / 100
    )::DECIMAL(28, 2) AS rolling_7d_avg,
    order_count,
    'Historical' AS data_type
FROM daily
WINDOW week AS (PARTITION BY region, category ORDER BY date ROWS 6 PRECEDING)
UNION ALL BY NAME
SELECT
    region,
    category,
    window_end + step AS date,
    'Forecast' AS data_type,
    (round_even(base * growth * 100, 0) / 100)::DECIMAL(28, 2) AS forecast_revenue
FROM bases, {{window_bounds}}, {{growth_steps}}
