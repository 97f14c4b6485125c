"""Structured Streaming jobs: enrichment, tracking, zone upkeep and ingestion.

Every job reads its sources as streams (file streams of landed Parquet, or
Kafka topics), processes each micro-batch in ``foreachBatch`` with the same
batch operators, writes each batch's output to its own ``batch=<id>``
folder (a replayed batch overwrites its folder, so nothing is lost or
repeated).  Cross-batch state is kept the same way: a batch writes only what
it changes, and readers merge the changes of all batches.  The stream checkpoint records which input was consumed.
"""
