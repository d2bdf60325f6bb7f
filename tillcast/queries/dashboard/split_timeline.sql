SELECT *, CASE WHEN data_type = 'Historical' THEN 'history' ELSE 'forecast' END AS part
FROM {{sales_forecast}}
