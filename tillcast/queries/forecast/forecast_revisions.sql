WITH run_dates AS (
    SELECT DISTINCT (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS run_date
    FROM order_lines
),
runs AS (
    SELECT run_date, max(order_date) AS anchor_date
    FROM run_dates
    JOIN order_lines ON booked_at < run_date
    GROUP BY ALL
)
SELECT
    run_date,
    anchor_date,
    count(*) FILTER (booked_at < run_date) AS known_lines,
    coalesce(sum(sales) FILTER (booked_at < run_date), 0)::DECIMAL(28, 2) AS known_sales,
    count(*) FILTER (booked_at >= run_date) AS late_lines,
    coalesce(sum(sales) FILTER (booked_at >= run_date), 0)::DECIMAL(28, 2) AS late_sales,
    known_sales::DOUBLE / count(DISTINCT order_date) FILTER (booked_at < run_date) AS known_base,
    (known_sales + late_sales)::DOUBLE / count(DISTINCT order_date) AS final_base
FROM runs
JOIN order_lines ON order_date BETWEEN anchor_date - INTERVAL 6 MONTH AND anchor_date
GROUP BY run_date, anchor_date
