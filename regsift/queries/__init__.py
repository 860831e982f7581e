"""Built-in jobs that run against a data folder (see ``regsift.sources.tables``).

Each job takes ``(spark, folder)`` and returns a DataFrame. Rules are loaded from the file set in the
``spark.regsift.rules`` session config, or use the defaults if it is unset. Jobs that write also take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries, which the tests use to
compute expected results under the default rules.
"""
