-- Unrounded statistics of the raw amounts.
SELECT
    count(unrounded) AS n,
    avg(unrounded) AS mean,
    stddev_samp(unrounded) AS std,
    min(unrounded) AS min,
    quantile_cont(unrounded, 0.25) AS p25,
    quantile_cont(unrounded, 0.5) AS p50,
    quantile_cont(unrounded, 0.75) AS p75,
    max(unrounded) AS max
FROM {{parsed_text}}
