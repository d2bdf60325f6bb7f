SELECT *, (SELECT count(*) FROM {{trailing_window}}) AS n_rows FROM {{window_bounds}}
