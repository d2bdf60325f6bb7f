SELECT *, 'Historical' AS data_type, NULL::DECIMAL(28, 2) AS forecast_revenue
FROM {{rolling_average}}
