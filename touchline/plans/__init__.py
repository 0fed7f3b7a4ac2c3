"""Batch jobs and reports.

Each has a function that takes DataFrames (and a warehouse, if it writes) and a `(spark, data_dir)` entry point that
runs it on the tables in one directory. The entry point never modifies that directory. Jobs that would modify its
tables work on a copy, and jobs that create derived tables write them to a `target` directory.
"""
