WITH customers AS (
    SELECT
        customer_id,
        sum(sales)::DECIMAL(28, 2) AS window_sales,
        (sum(sales) * 100)::HUGEINT AS weight,
        (SELECT sum(forecast_revenue) * 100 FROM {{linear_growth_forecast}})::HUGEINT AS budget
    FROM {{trailing_window}}
    GROUP BY customer_id
    HAVING sum(sales) > 0
),
shares AS (
    SELECT
        *,
        budget * weight // sum(weight) OVER () AS cents,
        budget * weight % sum(weight) OVER () AS remainder
    FROM customers
    WHERE budget > 0
),
rounded AS (
    SELECT
        *,
        row_number() OVER (ORDER BY remainder DESC, customer_id NULLS LAST)
            <= budget - sum(cents) OVER () AS gets_a_cent
    FROM shares
)
SELECT
    customer_id,
    window_sales,
    ((cents + gets_a_cent::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS target
FROM rounded
