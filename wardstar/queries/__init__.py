"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds one Parquet file or directory per input table, named ``<table>.parquet``. Queries
that write tables accept a ``target`` directory, which defaults to a new one in shared scratch space.

Each module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL, written
for clarity rather than scale. The tests compare their results.
"""
