-- Each change that can be applied, once.
SELECT DISTINCT *
FROM line_changes
WHERE change_type = 'delete' OR (
    change_type = 'upsert' AND order_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
)
