-- The 60 days ahead, each with the factor by which the base has grown.
SELECT step::INT AS step, 1 + 3.3e-4 * step AS growth FROM generate_series(1, 60) AS steps (step)
