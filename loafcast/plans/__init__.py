"""Batch jobs.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory holds plain SQL reference implementations of the exact (non-approximate) jobs for the tests.
"""
