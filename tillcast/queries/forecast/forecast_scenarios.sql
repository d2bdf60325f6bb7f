WITH settings AS (
    SELECT
        setting_id,
        coalesce(window_months, 6) AS n_months,
        coalesce(rolling_rows, 7) AS n_rows,
        coalesce(horizon_days, 60) AS horizon,
        coalesce(daily_growth, 3.3e-4) AS growth
    FROM forecast_settings
    WHERE least(n_months, n_rows, horizon) >= 1 AND greatest(n_months, n_rows, horizon) <= 10000
        AND growth BETWEEN -1 AND 1
),
daily AS (
    SELECT
        settings.*,
        order_date AS date,
        coalesce(sum(sales), 0)::DECIMAL(28, 2) AS actual_revenue,
        count(order_id) AS order_count
    FROM settings, order_lines
    WHERE order_date >= (SELECT max(order_date) FROM order_lines) - to_months(n_months)
    GROUP BY ALL
),
bases AS (
    SELECT
        setting_id, horizon, growth, max(date) AS anchor,
        sum(actual_revenue)::DOUBLE / count(*) AS base
    FROM daily
    GROUP BY ALL
)
SELECT
    setting_id,
    date,
    actual_revenue,
    (
        round_even((sum(actual_revenue) OVER frame)::DOUBLE / count(*) OVER frame * 100, 0) / 100
    )::DECIMAL(28, 2) AS rolling_avg,
    order_count,
    'Historical' AS data_type
FROM daily
WINDOW frame AS (PARTITION BY setting_id ORDER BY date ROWS n_rows - 1 PRECEDING)
UNION ALL BY NAME
SELECT
    setting_id,
    anchor + step::INT AS date,
    'Forecast' AS data_type,
    (round_even(base * (1 + growth * step) * 100, 0) / 100)::DECIMAL(28, 2) AS forecast_revenue
FROM bases, unnest(generate_series(1, horizon)) AS steps (step)
