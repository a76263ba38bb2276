"""aerolith: weather and sensor time-series analytics on Spark.

Operators are ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions.  Batch and streaming jobs share one set of alert rules, and
training and serving share one feature builder.  ``aerolith.plans`` holds the
runnable jobs: each takes a Spark session and the folder holding the tables.
"""

__version__ = "0.1.0"
