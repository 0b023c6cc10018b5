"""Whole jobs: each reads a folder of tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed
tables as ``<name>.parquet`` (``hotspots``, ``landing_files``, ``record_actions``).
"""
