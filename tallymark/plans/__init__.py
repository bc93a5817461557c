"""The standard queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables declared in :mod:`tallymark.sources.tables`. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL queries, which the tests use as a reference.
"""
