WITH figures AS (
    SELECT
        range_id,
        coalesce(sum(actual_revenue), 0)::DECIMAL(28, 2) AS total_revenue,
        sum(actual_revenue)::DOUBLE / count(actual_revenue) AS avg_daily_revenue,
        coalesce(sum(order_count), 0)::BIGINT AS total_orders
    FROM dashboard_ranges
    LEFT JOIN {{filter_date_range}} USING (range_id)
    GROUP BY range_id
),
whole AS (
    SELECT
        sum(forecast_revenue)::DECIMAL(28, 2) AS forecast_total,
        min(date) AS min_date,
        max(date) AS max_date
    FROM {{sales_forecast}}
)
SELECT
    *,
    format('${:,}', round_even(total_revenue::DOUBLE, 0)::BIGINT) AS revenue_label,
    coalesce(format('${:,}', round_even(avg_daily_revenue, 0)::BIGINT), 'N/A') AS average_label,
    format('{:,}', total_orders) AS orders_label,
    coalesce(format('${:,}', round_even(forecast_total::DOUBLE, 0)::BIGINT), 'N/A') AS forecast_label
FROM figures, whole
