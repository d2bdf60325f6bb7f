SELECT * FROM {{sales_forecast}}
