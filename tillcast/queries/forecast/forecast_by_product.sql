WITH recent AS {{trailing_window}},
bases AS (
    SELECT
        product_id,
        coalesce(sum(sales), 0)::DOUBLE / (SELECT count(DISTINCT order_date) FROM recent) AS base
    FROM recent
    GROUP BY product_id
)
SELECT product_id, window_end + step AS date, step, base, base * growth AS forecast_revenue
FROM bases, {{window_bounds}}, {{growth_steps}}
