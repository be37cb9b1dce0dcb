"""Predefined queries that run the jobs and reports on a directory of input tables.

Each query takes (spark, tables) and returns a DataFrame; `tables` is the directory containing
the Parquet tables named in `tapcast.schema`. Queries write any output to a new directory under
`spark.checkpoint.dir`. Where a result can be expressed in SQL, a constant next to the query holds
the equivalent DuckDB SQL, and the tests compare the two results.
"""
