WITH lags AS (
    SELECT
        ship_mode,
        region,
        count(*) AS n_lines,
        count(*) FILTER (ship_date IS NULL) AS n_unshipped,
        count(*) FILTER (ship_date < order_date) AS n_negative,
        list_sort(list((ship_date - order_date)::INT) FILTER (ship_date >= order_date)) AS sorted
    FROM order_lines
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted),
    list_avg(sorted) AS mean_days,
    sorted[(len(sorted) + 1) // 2] AS median_days,
    sorted[(9 * len(sorted) + 9) // 10] AS p90_days,
    sorted[-1] AS max_days
FROM lags
