"""Structured Streaming versions of the ledger and feed jobs.

Every job reads a *landing folder*: a directory into which an upstream process drops
Parquet files as data arrives. Spark's file stream source picks up new files in order
of arrival, records which ones it has consumed in the query's checkpoint, and hands
them to the job in micro-batches. All progress lives in the checkpoint, so a job can
be stopped at any moment and started again: it resumes after the last committed batch
and neither loses nor repeats rows.

Two sink patterns give that exactly-once behaviour:

* the Parquet *file sink* (append mode) commits each batch's files in its own log, and
  readers of the folder see only committed files;
* a ``foreachBatch`` *changelog* writes each batch's changed rows into a folder named
  after the batch id, replacing that folder if the batch is retried; the current table
  is the latest version of every key (see :mod:`ledgerline.streaming.runner`).

Stateful operators (deduplication, per-key running totals, watermarked day totals)
keep their state in Spark's state store, partitioned by key and checkpointed with
the query; large state should use the RocksDB provider.
"""
