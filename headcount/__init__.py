"""Workforce analytics on Spark.

Loads raw HR exports (employees, recruiting spend, salary bands) into typed DataFrames, merges
repeated exports into a current roster, checks data quality, and computes pay, tenure, hiring,
exit, performance and recruiting-cost reports. Every step is a lazy DataFrame transformation
built from native Spark expressions, so it runs unchanged on a laptop or a cluster.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]
