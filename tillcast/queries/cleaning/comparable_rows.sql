-- The raw rows as cleaning compares them: dates as dates, sales still as text.
SELECT
    * EXCLUDE (ordered, shipped, unrounded, bad_order_date, bad_ship_date)
        REPLACE (ordered AS order_date, shipped AS ship_date),
    bad_order_date OR bad_ship_date AS bad_date
FROM {{parsed_text}}
