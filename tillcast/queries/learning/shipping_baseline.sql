-- The lines that the shipping model predicts, with their days and the mean of their ship mode.
WITH lines AS (
    SELECT *, (CASE WHEN ship_date >= order_date THEN ship_date - order_date END)::INT AS shipping_days
    FROM {{lines_with_cutoff}}
)
SELECT
    line_id,
    shipping_days,
    coalesce(
        avg(shipping_days) FILTER (order_date <= cutoff) OVER (PARTITION BY ship_mode),
        avg(shipping_days) FILTER (order_date <= cutoff) OVER ()
    ) AS baseline_days
FROM lines
QUALIFY order_date > cutoff AND baseline_days IS NOT NULL
