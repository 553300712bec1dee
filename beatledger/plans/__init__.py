"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written data. Where a query
can be expressed in SQL, ``sql/<name>.sql`` holds the DuckDB equivalent, and the tests compare the two.
"""
