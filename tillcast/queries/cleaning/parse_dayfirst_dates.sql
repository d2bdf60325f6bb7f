WITH candidates AS (
    SELECT
        *,
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS o,
        try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS s
    FROM raw_lines
)
SELECT * EXCLUDE (o, s) REPLACE (
    CASE WHEN year(o) BETWEEN 1678 AND 2261 THEN o END AS order_date,
    CASE WHEN year(s) BETWEEN 1678 AND 2261 THEN s END AS ship_date
)
FROM candidates
