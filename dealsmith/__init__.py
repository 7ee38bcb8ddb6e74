"""dealsmith: a Spark-native engine for a shopping-deals catalogue and its event streams.

Subpackages:

- ``sources``   scans and sinks: raw archives, landed API pages, JSON lines, CSV, topic streams.
- ``functions`` column expressions: time codecs, HTML stripping, display formats, record decoding.
- ``operators`` DataFrame -> DataFrame operators: cleaning, versions, taxonomy, catalogue views,
  searches, subscriptions, affinity.
- ``streaming`` Structured Streaming forms of the live jobs, with checkpoints.
- ``plans``     ready-to-run jobs that read the landed tables from a folder and compose operators.
"""

__all__ = ["config", "schemas", "tables"]
