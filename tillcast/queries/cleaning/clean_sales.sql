WITH lines AS (
    SELECT * EXCLUDE (amount, bad_date) REPLACE (amount AS sales)
    FROM (SELECT DISTINCT * FROM {{comparable_rows}} WHERE NOT bad_date)
    WHERE order_date IS NOT NULL AND sales IS NOT NULL AND region IS NOT NULL
        AND category IS NOT NULL
)
SELECT * FROM {{derived_columns}}
