SELECT line_id, order_date, is_weekend FROM {{enrich_lines}}
