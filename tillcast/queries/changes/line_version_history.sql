WITH line_events AS (
    SELECT *, booked_at AS valid_from, 0 AS stage FROM order_lines
    UNION ALL BY NAME
    SELECT *, changed_at AS valid_from, 1 AS stage FROM {{valid_changes}}
),
bounded AS (
    SELECT
        *,
        lead(valid_from) OVER (PARTITION BY line_id ORDER BY stage, valid_from, change_id) AS valid_to
    FROM line_events
)
SELECT
    line_id,
    (row_number() OVER (PARTITION BY line_id ORDER BY stage, valid_from, change_id))::INT AS version_no,
    change_id, order_date, ship_date, region, category, sales, valid_from, valid_to
FROM bounded
WHERE change_type IS DISTINCT FROM 'delete'
