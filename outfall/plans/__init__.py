"""Batch jobs, grouped by domain. Each job takes ``(spark, source)`` and returns a DataFrame."""
