"""Built-in queries over a folder of the shop's tables (see ``corated.sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept ``output``, which
defaults to a scratch folder that is deleted on application exit. The ``*_sql`` modules provide brute-force DuckDB
reference implementations of the exact queries, and the tests compare the two.
"""
