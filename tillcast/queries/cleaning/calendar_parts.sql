SELECT line_id, order_date, year, month_num, quarter, week_num FROM {{enrich_lines}}
