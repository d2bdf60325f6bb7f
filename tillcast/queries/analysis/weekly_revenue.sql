WITH daily AS (
    SELECT region, order_date, count(*) AS n, coalesce(sum(sales), 0) AS revenue
    FROM order_lines
    GROUP BY ALL
)
SELECT
    region,
    date_trunc('week', order_date)::DATE AS week_start,
    isoyear(order_date)::INT AS iso_year,
    week(order_date)::INT AS week_num,
    coalesce(sum(revenue) FILTER (isodow(order_date) <= 5), 0)::DECIMAL(28, 2) AS weekday_sales,
    coalesce(sum(revenue) FILTER (isodow(order_date) > 5), 0)::DECIMAL(28, 2) AS weekend_sales,
    sum(n)::BIGINT AS n_lines,
    count(*)::INT AS n_days,
    dayname(first(order_date ORDER BY revenue DESC, order_date)) AS best_day
FROM daily
GROUP BY ALL
