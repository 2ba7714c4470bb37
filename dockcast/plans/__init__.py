"""Batch jobs: each reads input tables, applies operators and returns a DataFrame.

Every job is called as `job(spark, data_dir)`. Jobs that write tables also accept `out_dir`, which
defaults to a temporary directory on shared storage. Most modules have a companion `_sql` module
with equivalent DuckDB queries, which the tests use as a reference for the jobs' results.
"""
