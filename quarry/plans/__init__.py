"""Ready-made jobs over the project's tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` is a folder holding one Parquet file or folder per
table (``<name>.parquet``).  Jobs return a lazy DataFrame of their result; jobs that write tables
(loads, merges, streams) do so under the session's ``spark.checkpoint.dir`` and return the written
table read back.
"""
