"""Whole jobs: each function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the source tables as ``<name>.parquet``. The
functions read what they need with declared schemas, compose the operators lazily and
return the result without running it, unless the job's purpose is to write a table
(the result is then that table read back).
"""
