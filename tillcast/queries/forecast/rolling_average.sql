SELECT
    *,
    (
        round_even((sum(actual_revenue) OVER week)::DOUBLE / count(*) OVER week * 100, 0) / 100
    )::DECIMAL(28, 2) AS rolling_7d_avg
FROM {{daily_revenue}}
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
