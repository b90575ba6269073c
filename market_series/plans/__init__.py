"""Batch queries and jobs: functions of a session and a data folder that return a DataFrame.

A query's result is lazy, though planning it may run small jobs that find hot keys or the latest
date. Jobs also take an `output_dir`, write their results under it and return what they stored.
Modules ending in `_sql` state the same results in DuckDB SQL, for the tests.
"""
