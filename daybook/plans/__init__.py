"""Batch jobs and reports, one package per domain.

In each package, ``queries`` binds the jobs to the tables in a data directory and ``sql`` holds the
equivalent DuckDB reference queries, which the tests compare them against.
"""
