SELECT date_trunc('month', order_date)::DATE AS order_date, count(*) AS order_count
FROM order_lines
GROUP BY ALL
