"""Job definitions: functions that take a SparkSession and ``inputs`` and return a DataFrame.

Jobs that write tables, reports or models also take an ``output`` folder. Each ``*_sql`` module holds independent
DuckDB reference queries for the corresponding jobs; the tests compare their results.
"""
