"""End-to-end jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
file or folder per table (``<tables_dir>/<name>.parquet``), and returns a lazy
DataFrame. Operators live in ``kestrel.operators`` and take DataFrames.
"""
