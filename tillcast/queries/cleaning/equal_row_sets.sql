-- Each set of equal rows with readable dates: its size and the required values that it lacks.
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN order_date IS NULL THEN 'order_date' END,
        CASE WHEN sales IS NULL THEN 'sales' END,
        CASE WHEN region IS NULL THEN 'region' END,
        CASE WHEN category IS NULL THEN 'category' END
    ) AS lacking
FROM (SELECT *, count(*) AS copies FROM {{comparable_rows}} WHERE NOT bad_date GROUP BY ALL)
