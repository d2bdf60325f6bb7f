WITH earlier AS {{sales_forecast}},
merged AS {{merge_line_changes}},
restated AS (WITH order_lines AS (SELECT * FROM merged) SELECT * FROM {{sales_forecast}})
SELECT
    restated.*,
    earlier.data_type AS previous_type,
    coalesce(earlier.actual_revenue, earlier.forecast_revenue) AS previous_revenue
FROM restated
LEFT JOIN earlier USING (date)
