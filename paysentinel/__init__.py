"""paysentinel: Spark-native payment monitoring.

Decodes payment and order events landed from a message broker, routes each
record to the archive or the dead-letter output, computes windowed gateway
metrics and their micro-batch changelogs, and serves dashboard series,
alerts, reconciliation and data-quality reports on top.  Every operator is a
``DataFrame -> DataFrame`` function that runs on batch tables and, where the
semantics allow, on Structured Streaming sources.
"""

__version__ = "0.1.0"
