"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
table per name (``<name>.parquet``) for the control tables, the source
tables, the current Raw copy, the load log and the landing-file listing.
Jobs that write do so into a fresh warehouse below the session's
checkpoint folder and return what they wrote, read back.
"""
