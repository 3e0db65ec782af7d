"""Queries and jobs, organized by domain.

A function that takes `(spark, data_dir)` is a named query over the tables in a data directory. A `run_...` function
is an end-to-end job: it takes inputs and settings, writes its results under `output`, and returns them keyed by name.
A `.sql` file next to a query is the equivalent DuckDB SQL, which the tests use as a reference.
"""
