SELECT
    column_name,
    value,
    first_value(value) OVER (
        PARTITION BY column_name, lower(nfc_normalize(trim(value, ' ')))
        ORDER BY count(*) DESC, value
    ) AS usual_value,
    count(*) AS n_lines,
    coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
FROM {{line_labels}}
WHERE value IS NOT NULL
GROUP BY column_name, value
