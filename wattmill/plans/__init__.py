"""Named queries: functions of ``(spark, data_dir)`` that run a job or report on a data directory.

Queries that write use a new scratch warehouse, so the data directory is never modified. Each
module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
