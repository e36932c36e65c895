"""Job entry points.

Each job takes a SparkSession and ``data_dir``, the location of its input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB SQL versions of the jobs with exact results,
which the tests use as independent reference implementations.
"""
