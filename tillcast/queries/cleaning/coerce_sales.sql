WITH candidates AS (
    SELECT
        *,
        try_cast(regexp_extract(sales, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM raw_lines
)
SELECT * EXCLUDE (x) REPLACE (
    (CASE WHEN abs(x) < 1e13 THEN round_even(x * 100, 0) / 100 END)::DECIMAL(18, 2) AS sales
)
FROM candidates
