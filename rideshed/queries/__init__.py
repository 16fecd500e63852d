"""Predefined queries on a data folder, using the default study settings.

Each query takes ``(spark, data_folder)`` and returns a DataFrame. Queries that write files use a new
folder under ``spark.checkpoint.dir``; call the underlying job to choose the output path and settings.

The ``<NAME>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL and
is not optimised for speed. The tests compare each query's result with its reference SQL.
"""
