"""Predefined Spark jobs.

Each job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write tables also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries that the tests compare results against.
"""
