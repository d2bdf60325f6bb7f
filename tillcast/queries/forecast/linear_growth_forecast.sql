SELECT
    anchor_date + step AS date,
    (round_even(avg_daily_revenue * growth * 100, 0) / 100)::DECIMAL(28, 2) AS forecast_revenue,
    'Forecast' AS data_type
FROM {{daily_baseline}}, {{growth_steps}}
