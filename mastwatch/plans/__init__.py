"""Named queries over a data directory, grouped by topic.

A query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write tables put them
in a new directory under `spark.checkpoint.dir`; to choose the location, call the underlying job directly.

Queries that can be expressed in SQL have a DuckDB reference statement of the same name in the same
directory, and the tests check that their results match.
"""
