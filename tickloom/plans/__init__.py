"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules hold the DuckDB reference queries used in tests.
"""
