SELECT (row_number() OVER ())::INT AS position, *
FROM (SELECT * FROM raw_lines ORDER BY ALL NULLS FIRST LIMIT 5)
