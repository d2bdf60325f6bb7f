SELECT
    change_id,
    line_id,
    change_type,
    changed_at,
    booked.region,
    booked.sales AS booked_sales,
    CASE WHEN change_type = 'upsert' THEN changed.sales END AS new_sales,
    (coalesce(new_sales, 0) - coalesce(booked.sales, 0))::DECIMAL(28, 2) AS difference
FROM {{valid_changes}} AS changed
JOIN order_lines AS booked USING (line_id)
WHERE changed_at BETWEEN booked_at AND booked_at + INTERVAL 720 HOUR
    AND (change_type = 'delete' OR changed.sales IS DISTINCT FROM booked.sales)
