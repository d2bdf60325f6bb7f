-- The names whose categories are predicted, and whether the model has seen them.
WITH typed AS (
    SELECT
        *,
        coalesce(category IS NOT NULL AND order_date <= max(order_date) OVER () - 365, false) AS teaches
    FROM {{type_raw_fields}}
)
SELECT product_name, count(*) FILTER (category IS NULL) AS n_missing, bool_or(teaches) AS in_training
FROM typed
WHERE product_name IS NOT NULL
GROUP BY product_name
QUALIFY bool_or(in_training) OVER ()
