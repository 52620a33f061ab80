"""Job-market analytics on Spark, measuring how open tech hiring is to entry-level candidates."""

__version__ = "0.1.0"
