"""Batch jobs. Each is called as ``job(spark, source)`` and returns a DataFrame."""
