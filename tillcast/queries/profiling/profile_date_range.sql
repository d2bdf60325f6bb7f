SELECT
    min(ordered) AS first_date,
    max(ordered) AS last_date,
    (max(ordered) - min(ordered))::INT AS span_days
FROM {{parsed_text}}
