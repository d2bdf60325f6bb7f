SELECT
    booked_at::DATE - back::INT AS window_start,
    category,
    count(*) AS n_lines,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS revenue,
    max(sales) AS largest_sale
FROM order_lines, range(7) AS offsets (back)
GROUP BY ALL
