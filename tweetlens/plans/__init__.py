"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` (plus optional parameters), reads the tables it
needs from ``data_dir``, and returns a DataFrame. Intermediate tables and fitted
models are written under the session's shared work folder (``spark.checkpoint.dir``),
keyed by the input folder, so reruns and sibling jobs reuse them. Modules ending in
``_sql`` hold reference SQL (DuckDB dialect) stating what the exact jobs return.
"""
