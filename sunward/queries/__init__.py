"""Predefined queries. Each takes a SparkSession and the raw data directory.

Queries that write data use their own scratch directory, which exists until the process exits.
To persist the tables, call the functions in `sunward.jobs` with your own paths.
"""
