SELECT
    category,
    year(order_date)::INT AS year,
    count(sales) AS n,
    sum(sales)::DOUBLE / count(sales) AS mean,
    stddev_samp(sales) AS std,
    min(sales) AS min,
    quantile_cont(sales::DOUBLE, 0.25) AS p25,
    quantile_cont(sales::DOUBLE, 0.5) AS p50,
    quantile_cont(sales::DOUBLE, 0.75) AS p75,
    max(sales) AS max
FROM order_lines
GROUP BY ALL
