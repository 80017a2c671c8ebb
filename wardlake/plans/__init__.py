"""Named jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the datasets defined in ``wardlake.sources.datasets``. Jobs that write data use
a new directory under ``spark.checkpoint.dir``. Each ``_sql`` module holds the DuckDB reference
queries for the matching job module, which the tests compare the job results against.
"""
