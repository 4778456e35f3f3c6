"""shoplens: real-time shop analytics on Spark.

App launch and behaviour logs, a database change feed and order messages become
daily-active-device and order tables, and reports, sales breakdowns and a small
keyword search run over them. Everything is expressed with DataFrame operations
so that Catalyst plans the scans, shuffles and aggregates.

Layout:

- ``functions``: Column expressions (time cuts, tokens, masking, JSON stamping).
- ``sources``: table readers, stream readers and keyed parquet sinks.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the named queries, each a function of ``(spark, folder)``.
- ``streaming``: Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
