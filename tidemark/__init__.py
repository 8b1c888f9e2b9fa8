"""tidemark: a PySpark library for shop click-stream and order events.

Events arrive as JSON messages on a topic, land append-only in a raw table,
are normalized into bronze, reduced to the latest version of each event id in
silver, and summarized per event-time minute in three metric tables. Around
that path sit contract validation and publishing, data-quality checks, a
checkpointed window export to a lakehouse table, and Structured Streaming
versions of the load and of the layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters to the scan, prune columns and plan
partial aggregation; the job functions in :mod:`tidemark.plans` and
:mod:`tidemark.streaming` read tables from a folder, compose the operators and
write results.
"""

__version__ = "0.1.0"
