SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value) AS position, value
FROM (SELECT region, category FROM {{clean_sales}})
UNPIVOT (value FOR column_name IN (region, category))
GROUP BY column_name, value
