"""Built-in queries. Each takes a SparkSession and a folder of raw market data, and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To publish to a permanent location, call the
jobs in :mod:`hourgrid.plans` and :mod:`hourgrid.streaming`, or use the CLI.

Most queries have an independent DuckDB SQL definition alongside them, which the tests use as a reference; see
:mod:`hourgrid.queries.definitions`.
"""
