"""billscope: billing and customer-account analytics on Spark.

Every report is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, joins, aggregates and windows, so Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies at run time.
"""

__version__ = "0.1.0"
