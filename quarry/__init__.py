"""quarry: frequent-pattern mining and retail, market, training-log and image analytics on Spark.

Every job is a plain function over Spark DataFrames. Heavy work stays inside Spark's
JVM operators (joins, aggregations, windows); Python runs only small per-batch helpers
such as PNG decoding.
"""

__version__ = "0.1.0"
