SELECT
    range_id,
    strftime(date, '%Y-%m') AS month,
    sum(actual_revenue)::DECIMAL(28, 2) AS actual_revenue
FROM {{filter_date_range}}
GROUP BY ALL
