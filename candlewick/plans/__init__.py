"""Named jobs over the stored tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the tables as ``<name>.parquet``.
Expected-result SQL beside a job states its result for DuckDB over the same
tables; the tests compare the two.
"""
