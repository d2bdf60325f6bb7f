SELECT *, (row_number() OVER (ORDER BY date))::INT AS position FROM {{sales_forecast}}
