"""Every job and report, exposed as a function that takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the deliveries and the stored warehouse as ``<table>.parquet`` and is treated as
read-only. Jobs that modify tables use a copy-on-write clone in a new directory under ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with reference queries in plain DuckDB SQL. The tests compare their results.
"""
