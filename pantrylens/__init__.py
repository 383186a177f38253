"""Spark jobs for delivery, catalog and clickstream analytics at a recipe business.

Every query is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables or a mapping from table name to DataFrame; see :mod:`pantrylens.sources.tables`.
"""

__version__ = "0.1.0"
