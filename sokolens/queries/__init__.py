"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
tables to a new directory under `spark.checkpoint.dir` and read their result back from there.

Queries that can be expressed in SQL have an equivalent DuckDB statement of the same name in their
package, and the tests compare the two results.
"""
