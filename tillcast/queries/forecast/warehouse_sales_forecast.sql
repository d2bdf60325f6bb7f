WITH order_lines AS (
    SELECT
        o_orderkey AS order_id,
        o_orderdate::DATE AS order_date,
        l_extendedprice * (1 - l_discount) / 100 AS x,
        (CASE WHEN abs(x) < 1e13 THEN round_even(x * 100, 0) / 100 END)::DECIMAL(18, 2) AS sales
    FROM lineitem
    JOIN part ON p_partkey = l_partkey
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE o_orderdate IS NOT NULL AND p_type IS NOT NULL AND NOT isnan(x)
)
SELECT * FROM {{sales_forecast}}
