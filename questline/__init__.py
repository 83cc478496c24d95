"""questline: a Spark-native data platform for video-game market data.

Player counts, live-stream audiences and store prices are archived as raw API
responses (Bronze), decoded and deduplicated into event tables (Silver), merged
into a star schema (Gold) and ranked within genres. Data contracts and a
monitoring layer with stateful alerts sit on top.

Layout:

* ``functions``  scalar column expressions shared by the operators
* ``operators``  pure ``DataFrame -> DataFrame`` building blocks
* ``sources``    table readers and Parquet sinks (idempotent append, keyed merge)
* ``plans``      jobs over a folder of tables, each taking ``(spark, folder)``
* ``streaming``  Structured Streaming versions of the ingestion and alert jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
