"""Ready-to-run queries. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

Queries for a single release also take a ``week``. Queries that publish output take an ``output_root``; if it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL, which are not
designed to scale. The tests compare the query results against them.
"""
