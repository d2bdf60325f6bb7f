SELECT DISTINCT * FROM raw_lines
