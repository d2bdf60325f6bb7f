WITH history AS {{rolling_average}},
dated (series, date, amount) AS (
    SELECT 'daily_revenue', date, actual_revenue FROM history
    UNION ALL
    SELECT 'moving_average', date, rolling_7d_avg FROM history
    UNION ALL
    SELECT 'forecast', date, forecast_revenue FROM {{linear_growth_forecast}}
    UNION ALL
    SELECT 'monthly_orders', order_date, order_count FROM {{monthly_order_volume}}
)
SELECT
    series,
    (row_number() OVER (PARTITION BY series ORDER BY date))::INT AS position,
    date::VARCHAR AS label,
    amount::DECIMAL(28, 2) AS amount
FROM dated
UNION ALL
SELECT 'category_sales', position, category, total_sales FROM {{category_totals}}
UNION ALL
SELECT 'region_sales', position, region, total_sales FROM {{region_summary}}
