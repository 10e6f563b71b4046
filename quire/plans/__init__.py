"""Reporting and maintenance jobs.  Each takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
