WITH daily AS (SELECT order_date, coalesce(sum(sales), 0) AS revenue FROM order_lines GROUP BY ALL),
bases AS (
    SELECT origins.order_date AS origin, sum(daily.revenue)::DOUBLE / count(*) AS base
    FROM daily AS origins
    JOIN daily
        ON daily.order_date BETWEEN origins.order_date - INTERVAL 6 MONTH AND origins.order_date
    WHERE origins.order_date <= (SELECT max(order_date) FROM daily) - 60
    GROUP BY ALL
    HAVING base > 0
),
outcomes AS (
    SELECT step, coalesce(revenue, 0) / forecast AS outcome
    FROM (
        SELECT step, origin + step AS order_date, base * growth AS forecast
        FROM bases, {{growth_steps}}
    )
    LEFT JOIN daily USING (order_date)
),
forecast AS (
    SELECT step, anchor_date + step AS date, avg_daily_revenue * growth AS forecast_revenue
    FROM {{daily_baseline}}, {{growth_steps}}
)
SELECT
    forecast.*,
    forecast_revenue * quantile_cont(outcome, 0.1) AS lower_bound,
    forecast_revenue * quantile_cont(outcome, 0.9) AS upper_bound,
    count(outcome)::INT AS n_origins
FROM forecast
LEFT JOIN outcomes USING (step)
GROUP BY forecast.step, date, forecast_revenue
