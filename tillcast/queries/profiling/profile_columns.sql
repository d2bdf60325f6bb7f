WITH counts AS (
    SELECT
        column_name,
        position,
        count(row_no) AS n_rows,
        count(row_no) - count(value) AS n_missing,
        count(*) FILTER (
            regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ) AS n_number,
        count(try_cast(regexp_extract(value, '^ *[+-]?\d+ *$') AS BIGINT)) AS n_integer,
        count(*) FILTER (
            year(try_strptime(regexp_extract(value, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y'))
            BETWEEN 1678 AND 2261
        ) AS n_date,
        max(length(value))::INT AS max_length
    FROM {{raw_columns}}
    LEFT JOIN {{raw_cells}} USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    position,
    CASE
        WHEN n_integer = n_rows THEN 'integer'
        WHEN n_number + n_missing = n_rows THEN 'float'
        ELSE 'text'
    END AS data_type,
    n_missing, n_number, n_integer, n_date, max_length
FROM counts
