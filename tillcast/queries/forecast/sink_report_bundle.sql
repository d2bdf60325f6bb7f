SELECT 'history' AS report, * FROM {{tag_history}}
UNION ALL BY NAME
SELECT 'forecast' AS report, * FROM {{linear_growth_forecast}}
UNION ALL BY NAME
SELECT 'timeline' AS report, * FROM {{sales_forecast}}
UNION ALL BY NAME
SELECT 'monthly_category_sales' AS report, * FROM {{monthly_category_sales}}
UNION ALL BY NAME
SELECT 'region_summary' AS report, * EXCLUDE (position) FROM {{region_summary}}
