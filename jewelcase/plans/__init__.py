"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Each module holds the jobs of one area and, beside a job whose result plain
SQL can state, that SQL as a constant over views named like the input
tables. The tests run the SQL in DuckDB and compare.
"""
