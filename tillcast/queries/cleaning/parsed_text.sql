-- The raw rows with what their dates and amounts read as.
WITH candidates AS (
    SELECT
        *,
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS o,
        try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS s,
        try_cast(regexp_extract(sales, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM {{present_text}}
)
SELECT
    * EXCLUDE (o, s, x),
    CASE WHEN year(o) BETWEEN 1678 AND 2261 THEN o END AS ordered,
    CASE WHEN year(s) BETWEEN 1678 AND 2261 THEN s END AS shipped,
    CASE WHEN abs(x) < 1e13 THEN x END AS unrounded,
    (round_even(unrounded * 100, 0) / 100)::DECIMAL(18, 2) AS amount,
    order_date IS NOT NULL AND ordered IS NULL AS bad_order_date,
    ship_date IS NOT NULL AND shipped IS NULL AS bad_ship_date
FROM candidates
