WITH grid AS (
    SELECT region, date
    FROM (SELECT DISTINCT region FROM order_lines), (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
        FROM order_lines
    )
),
waiting AS (
    SELECT region, line_id, sales, unnest(range(order_date, ship_date, INTERVAL 1 DAY))::DATE AS date
    FROM order_lines
    WHERE ship_date > order_date
)
SELECT
    region,
    date,
    count(line_id) AS open_lines,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS open_sales
FROM grid
LEFT JOIN waiting USING (region, date)
GROUP BY ALL
