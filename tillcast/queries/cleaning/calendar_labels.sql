SELECT line_id, order_date, month_name, quarter_label, day_name, month_year FROM {{enrich_lines}}
