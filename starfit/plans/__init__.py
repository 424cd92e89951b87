"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, ``<module>_sql.py`` provides a simple, unoptimized reference
implementation in DuckDB SQL. The tests compare each job's output against it.
"""
