WITH winners AS (
    SELECT *
    FROM {{valid_changes}}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (booked_at) FROM order_lines ANTI JOIN winners USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_type), change_id AS last_change_id
FROM winners
WHERE change_type = 'upsert'
