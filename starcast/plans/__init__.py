"""Named queries over a directory of the standard tables, using default settings.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
path in the shared checkpoint directory. The `*_sql` modules provide equivalent DuckDB SQL for
queries with exact results.
"""
