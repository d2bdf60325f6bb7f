"""Predefined queries over a data directory that stores each table as ``<name>.parquet``.

Every public function in a subpackage takes ``(spark, data_dir)`` and returns a DataFrame. Queries
that run a job write any outputs to a new location in the session's shared directory. Where a
query can be expressed in plain SQL, a DuckDB equivalent is stored next to the code, and the tests
compare the two results.
"""
