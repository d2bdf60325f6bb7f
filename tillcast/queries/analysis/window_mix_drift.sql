WITH counts AS (
    SELECT
        column_name,
        value,
        count(*) FILTER (order_date >= window_start) AS current_lines,
        count(*) FILTER (order_date < window_start) AS previous_lines
    FROM {{line_labels}}, {{window_bounds}}
    WHERE order_date >= window_end - INTERVAL 12 MONTH
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        current_lines / nullif(sum(current_lines) OVER same_column, 0) AS current_share,
        previous_lines / nullif(sum(previous_lines) OVER same_column, 0) AS previous_share
    FROM counts
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT
    *,
    sum(abs(current_share - previous_share)) OVER (PARTITION BY column_name) / 2 AS column_drift
FROM shares
