SELECT
    *,
    format('${:,.2f}', total_sales::DOUBLE) AS cents_label,
    format('${:,}', round_even(total_sales::DOUBLE, 0)::BIGINT) AS dollar_label,
    format('${}K', round_even(total_sales::DOUBLE / 1000, 0)::BIGINT) AS thousands_label,
    format('{:,}', order_count) AS count_label
FROM {{region_summary}}
