"""Named jobs over the input folder: each takes ``(spark, folder)`` and
returns the job's result as a DataFrame. A SQL statement beside a job states the
same result for DuckDB, over views named after the input tables."""
