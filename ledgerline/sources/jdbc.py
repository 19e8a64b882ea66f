"""Relational databases over JDBC: parallel table extracts, query extracts and counted appends.

A table extract split on a numeric column reads ``num_partitions`` ranges in parallel.
Spark leaves the first and last range open-ended and sends NULLs of the split column to
the first one, so every row is read exactly once even outside the given bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.files import export_csv, read_csv


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The whole table, optionally read in parallel ranges of ``column``."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Run ``query`` inside the database; its columns keep the query's names.

    The result schema is resolved when this is called, so a failing query raises here
    instead of producing an empty frame.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    # Resolving the schema runs the query's metadata step now, so errors surface here.
    _ = df.schema
    return df


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Append ``df`` to an existing table by column name; one row with ``rows_loaded``."""
    loaded = df.count()
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
    return df.sparkSession.createDataFrame([(loaded,)], "rows_loaded bigint")


def transfer_via_csv(
    source: DataFrame,
    stage_path: str,
    load: Callable[[DataFrame], None],
    schema: T.StructType | None = None,
    stage_mode: str = "errorifexists",
) -> DataFrame:
    """Copy a table through a ';'-separated text stage; one row with ``rows_loaded``.

    The stage is written with ``stage_mode`` (``"overwrite"`` reuses a stage folder), read back with the source's schema (no type guessing) and
    handed to ``load``, which appends it to the target (a catalog or a JDBC table).
    """
    spark = source.sparkSession
    schema = schema or source.schema
    export_csv(source, stage_path, stage_mode)
    staged = read_csv(spark, stage_path, schema)
    load(staged)
    return spark.createDataFrame([(read_csv(spark, stage_path, schema).count(),)], "rows_loaded bigint")
