SELECT
    window_start,
    window_end,
    n_rows,
    (SELECT count(*) FROM {{daily_revenue}})::INT AS n_days,
    avg_daily_revenue,
    avg_daily_orders,
    projection.*
FROM {{window_summary}}, {{daily_baseline}}, (
    SELECT
        first(forecast_revenue ORDER BY date) AS first_day,
        last(forecast_revenue ORDER BY date) AS last_day,
        sum(forecast_revenue)::DECIMAL(28, 2) AS total_projected
    FROM {{linear_growth_forecast}}
) AS projection
