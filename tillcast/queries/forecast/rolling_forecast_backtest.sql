WITH daily AS (
    SELECT region, order_date, coalesce(sum(sales), 0) AS revenue FROM order_lines GROUP BY ALL
),
origins AS (
    SELECT DISTINCT order_date AS origin
    FROM daily
    WHERE order_date <= (SELECT max(order_date) FROM daily) - 60
),
bases AS (
    SELECT origin, region, count(*)::INT AS n_days, sum(revenue)::DOUBLE / count(*) AS base
    FROM origins
    JOIN daily ON order_date BETWEEN origin - INTERVAL 6 MONTH AND origin
    GROUP BY ALL
),
forecasts AS (
    SELECT bases.*, origin + step AS order_date, base * growth AS forecast
    FROM bases, {{growth_steps}}
)
SELECT
    origin, region, n_days, base,
    sum(forecast) AS forecast_total,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS actual_total,
    avg(abs(forecast - coalesce(revenue, 0))) AS mae,
    sqrt(avg((forecast - coalesce(revenue, 0)) ** 2)) AS rmse
FROM forecasts
LEFT JOIN daily USING (region, order_date)
GROUP BY ALL
