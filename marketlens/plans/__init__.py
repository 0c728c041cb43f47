"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that write tables return the written data. They write to a new directory under
``spark.checkpoint.dir`` or, except for the backfills in ``incremental``, to a given ``out_dir``.

Each module has a ``_sql`` counterpart with equivalent DuckDB SQL, in uppercase constants named
after the queries. The tests check that both implementations return the same results.
"""
