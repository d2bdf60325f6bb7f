SELECT strftime(date, '%Y-%m') AS month, sum(actual_revenue)::DECIMAL(28, 2) AS actual_revenue
FROM {{daily_revenue}}
GROUP BY ALL
