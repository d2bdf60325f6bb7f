WITH recent AS {{trailing_window}},
points AS (
    SELECT
        product_id,
        order_date - (SELECT max(order_date) FROM recent) AS x,
        coalesce(sum(sales), 0) AS y
    FROM (SELECT DISTINCT product_id FROM recent WHERE product_id IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT order_date FROM recent)
    LEFT JOIN recent USING (product_id, order_date)
    GROUP BY product_id, order_date
),
fits AS (
    SELECT
        product_id,
        CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
        avg(y) - slope * avg(x) AS intercept,
        CASE WHEN avg(y) > 0 THEN slope / avg(y) END AS daily_growth
    FROM points
    GROUP BY product_id
)
SELECT
    product_id, intercept, slope, daily_growth,
    sum(greatest(intercept + slope * step, 0)) AS forecast_total
FROM fits, {{growth_steps}}
GROUP BY ALL
