"""Runnable audit jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the screening tables as ``<name>.parquet``.
Jobs that write results put them under the session's shared folder
(``spark.checkpoint.dir``).
"""
