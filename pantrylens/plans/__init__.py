"""Queries over the source tables, grouped by domain. Each is a function of ``(spark, source)``."""
