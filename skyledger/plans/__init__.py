"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables defined in ``skyledger.sources.tables`` as ``<name>.parquet``. Queries that wrap a
batch job run it end to end and write its outputs to a new scratch directory. Queries that wrap a streaming job replay
the stored topic through it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
