SELECT order_id, order_date, region, category, sales FROM {{clean_sales}}
