SELECT *
FROM {{present_text}}
WHERE order_date IS NOT NULL AND sales IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
