"""Lakehouse jobs for a web shop's click and order events on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (topics and tables), ``plans`` (batch jobs and SQL
models) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
