"""Flight operations analytics on Apache Spark.

Transforms raw flight records into monthly route summaries, scores, audits and reports.
"""

__version__ = "0.2.0"
