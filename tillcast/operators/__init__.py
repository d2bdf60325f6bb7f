"""DataFrame transformations for cleaning, profiling, time series and reporting."""
