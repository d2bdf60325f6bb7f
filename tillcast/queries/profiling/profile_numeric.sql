SELECT n, (round_even(COLUMNS(* EXCLUDE (n)) * 100, 0) / 100)::DECIMAL(28, 2)
FROM {{amount_statistics}}
