WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY booked_at, line_id) AS place FROM order_lines
), firsts AS (
    SELECT *,
        min(place) OVER (PARTITION BY customer_id, segment) AS first_of_customer,
        min(place) OVER (PARTITION BY product_id, category, sub_category) AS first_of_product,
        min(place) OVER (PARTITION BY region, ship_mode) AS first_of_delivery
    FROM placed
)
SELECT line_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    dense_rank() OVER (ORDER BY first_of_customer) AS customer_key,
    dense_rank() OVER (ORDER BY first_of_product) AS product_key,
    dense_rank() OVER (ORDER BY first_of_delivery) AS delivery_key,
    order_id, order_date, ship_date, ship_mode, customer_id, segment, region, product_id, category, sub_category, sales
FROM firsts
