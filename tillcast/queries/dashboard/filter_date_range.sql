SELECT date, range_id, timeline.* EXCLUDE (date)
FROM dashboard_ranges
JOIN {{sales_forecast}} AS timeline
    ON start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date
WHERE data_type = 'Historical'
