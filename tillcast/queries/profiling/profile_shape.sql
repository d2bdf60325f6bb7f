SELECT count(*) AS n_rows, (SELECT count(*) FROM {{raw_columns}})::INT AS n_columns FROM raw_lines
