-- The raw export's columns with their positions.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (
    SELECT [
        'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'segment',
        'region', 'product_id', 'category', 'sub_category', 'product_name', 'sales', 'note'
    ] AS names
)
