"""Runnable queries and jobs.

Each is a function that takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that write
accept an ``output`` directory, which defaults to a new directory in the shared scratch space. Rerunning a job with the
same ``output`` resumes from the state stored there.

The ``sql`` directories contain equivalent DuckDB queries, which the tests use as an independent reference.
"""
