"""Shared pieces of the streaming jobs: landing-folder sources, changelog sinks, runs.

A job's folder ``out`` holds everything the job owns::

    out/_checkpoint   offsets, commits and operator state of the streaming query
    out/data          the sink (file sink or changelog, depending on the job)

``run_until_caught_up`` processes everything that has landed so far (trigger
``availableNow``) and stops; a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_path(out: str) -> str:
    return f"{out.rstrip('/')}/_checkpoint"


def data_path(out: str) -> str:
    return f"{out.rstrip('/')}/data"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB: state larger than executor memory spills to local
    disk, and only changed state is uploaded to the checkpoint on each commit.

    The provider is recorded in a query's checkpoint on its first run, so this must be
    set before a new query starts; restarts keep whatever the checkpoint names.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def landing_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``landing`` with a declared schema, oldest file first.

    ``files_per_batch`` bounds the size of a micro-batch; without it each batch takes
    everything that has landed since the previous one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def run_until_caught_up(
    writer: DataStreamWriter, out: str, query_conf: dict[str, str] | None = None
) -> StreamingQuery:
    """Start ``writer`` with the job's checkpoint, process all available input, stop.

    ``query_conf`` holds settings for this query only: a streaming query copies the
    session's settings when it starts, so they are set just for the start and the
    session's own values are restored right after.

    A failure inside the query is raised here, so a caller (or a scheduler running the
    job) sees a failed run rather than a silently stopped stream.
    """
    spark = SparkSession.getActiveSession()
    saved = {k: spark.conf.get(k, None) for k in (query_conf or {})}
    try:
        for k, v in (query_conf or {}).items():
            spark.conf.set(k, v)
        query = writer.option("checkpointLocation", checkpoint_path(out)).trigger(availableNow=True).start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def changelog_writer(out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's rows to ``data/batch_id=<id>``.

    Overwrite mode makes a retried batch (same id, same input after a restart) replace
    its earlier attempt, so every batch is stored exactly once.
    """
    target = data_path(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{target}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All rows of a changelog with their ``batch_id``; empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(data_path(out))
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version of every key: the values written by the highest batch id.

    ``max_by`` is an ordinary partial aggregate, so each task reduces its share of the
    changelog before the shuffle on the keys.
    """
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    grouped = changelog.groupBy(*keys) if keys else changelog
    return grouped.agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def day_event_time(date: str | Column) -> Column:
    """UTC midnight of a date as a timestamp: a watermark-able event time that does not
    depend on the session time zone or daylight-saving shifts."""
    c = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(c).cast("long") * 86400)


def event_day(ts: str | Column) -> Column:
    """Inverse of :func:`day_event_time`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
