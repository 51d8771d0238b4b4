"""Spark-native analytics for sensor-equipped parks and trail networks.

Operators are plain functions from DataFrames to DataFrames.  ``sources``
reads and writes tables, ``functions`` holds column expressions,
``operators`` holds the batch operators, ``streaming`` their Structured
Streaming forms and ``plans`` the whole jobs that wire them to stored tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
