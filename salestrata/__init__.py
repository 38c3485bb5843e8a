"""A medallion sales warehouse on Spark: landing files to Bronze, Silver, Gold and marts."""

__version__ = "0.1.0"
