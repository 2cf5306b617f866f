"""Entry points that run each job and report against a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables use a new
directory under ``spark.checkpoint.dir`` and read their result back from it. Where a result can be expressed
in plain SQL, a DuckDB reference query accompanies the function, and the tests check that the two match.
"""
