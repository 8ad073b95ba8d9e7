"""Predefined queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

A query applies operators or jobs to the tables with default parameters. Queries that write data use
a new folder under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
