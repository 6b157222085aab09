"""Predefined jobs over a mapping agency's tables.

Every job takes (spark, data_dir) and returns a DataFrame, where ``data_dir`` holds the Parquet tables
described in ``inputs``. Jobs that write data also take ``output``. Rerunning with the same ``output``
resumes or overwrites the previous run; if it is omitted, the job writes to a new folder under
``spark.checkpoint.dir``.
"""
