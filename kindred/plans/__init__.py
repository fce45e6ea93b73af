"""Predefined queries over a directory of input tables; each is a function of ``(spark, data_dir)``.

Queries that persist files, a model or table state write to the ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``. A backfill given the directory of an interrupted
run resumes after the last completed batch.

Where the result can be expressed in plain SQL, a constant next to the query holds the equivalent
DuckDB SQL, and the tests compare the two results.
"""
