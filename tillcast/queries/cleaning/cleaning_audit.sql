SELECT
    (SELECT count(*) FROM raw_lines) AS rows_in,
    (SELECT count(*) FROM {{comparable_rows}} WHERE bad_date) AS bad_date_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
    count(*) FILTER (lacking <> '') AS null_rows_removed,
    count(*) FILTER (lacking = '') AS rows_out,
    count(*) FILTER (lacking = '' AND amount IS NULL) AS junk_sales_kept
FROM {{equal_row_sets}}
