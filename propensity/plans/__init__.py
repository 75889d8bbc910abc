"""The campaign's batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where
a job can be expressed in plain SQL, a sibling ``*_sql`` module provides a DuckDB reference query,
and the tests compare the two results.
"""
