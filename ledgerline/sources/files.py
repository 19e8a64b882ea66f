"""Parquet and CSV datasets addressed by path.

Writers replace earlier output at their path (Spark's overwrite mode), compress with
zstd, and return the dataset read back, so that a caller's later steps start from the
written files rather than recomputing the lineage that produced them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import as_date, month_key
from ledgerline.sources.tables import LEDGER_TXN

CSV_SEPARATOR = ";"
CSV_WRITE_OPTIONS = {
    "sep": CSV_SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "emptyValue": "",
}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    compression: str = "zstd",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written dataset.

    By default an existing ``path`` is an error; ``mode="overwrite"`` replaces it and
    ``"append"`` adds to it.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as ';'-separated text with one header line.

    ``mode="overwrite"`` replaces an earlier export at ``path``; by default an existing
    ``path`` is an error.

    NULL is written as ``\\N`` and empty text as ``""``, so the two stay apart. Text that
    is itself ``\\N``, with any number of backslashes, gets one more, which
    :func:`read_csv` takes off. Quotes are doubled, and padding is kept because
    white-space trimming is off.
    """
    columns = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            value = F.when(value.rlike(r"^\\+N$"), F.concat(F.lit("\\"), value)).otherwise(value)
        columns.append(value.alias(field.name))
    df.select(*columns).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def _csv_value(field: T.StructField) -> Column:
    """The typed value of a column that was read as text or, for most types, as itself."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.when(value.rlike(r"^\\{2,}N$"), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    if isinstance(field.dataType, T.DecimalType):
        # A cast alone would round a value with more digits than the column's scale.
        fits = value.rlike(rf"^[+-]?\d*\.?\d{{0,{field.dataType.scale}}}0*([eE][+-]?\d+)?$")
        parsed = F.when(fits, value.try_cast(field.dataType))
        bad = F.raise_error(F.concat(F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), value))
        return F.when(value.isNull() | parsed.isNotNull(), parsed).otherwise(bad.cast(field.dataType))
    return value


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a ';'-separated export with a header using ``schema``; bad values fail the read.

    A decimal with more digits after the point than its column's scale is a bad value too.

    ``multiline`` keeps quoted line breaks inside values; it stops Spark splitting one
    file between tasks, so turn it off for exports known to have no line breaks.
    """
    options = dict(CSV_READ_OPTIONS)
    options["multiLine"] = "true" if multiline else "false"
    as_read = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DecimalType) else f.dataType) for f in schema]
    )
    rows = spark.read.schema(as_read).options(**options).csv(path)
    return rows.select(*[_csv_value(f).alias(f.name) for f in schema])


def load_ledger_by_month(
    spark: SparkSession, source_path: str, target_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Load the ledger into a Parquet dataset partitioned by booking month.

    The month is recomputed from ``transaction_date``. The ``rebalance`` hint shuffles
    rows by month and lets adaptive execution split a heavy month over several tasks,
    so each month gets a few large files instead of one file per task and month.
    ``mode="overwrite"`` makes a rerun replace the table rather than load it twice; by
    default an existing target is an error.
    """
    ledger = spark.read.schema(LEDGER_TXN).parquet(source_path)
    columns = ledger.columns
    ledger = ledger.withColumn("transaction_month", month_key("transaction_date"))
    (
        ledger.hint("rebalance", "transaction_month")
        .write.mode(mode)
        .option("compression", "zstd")
        .partitionBy("transaction_month")
        .parquet(target_path)
    )
    return spark.read.schema(LEDGER_TXN).parquet(target_path).select(*columns)


def scan_ledger_day(spark: SparkSession, path: str, day: _dt.date | str) -> DataFrame:
    """All ledger rows booked on ``day``.

    The date equality reaches the Parquet reader as a pushed filter (row groups whose
    statistics exclude the day are skipped), and the month equality prunes whole
    directories when the dataset is partitioned by ``transaction_month``.
    """
    day = as_date(day)
    ledger = spark.read.schema(LEDGER_TXN).parquet(path)
    return ledger.where(
        (F.col("transaction_month") == day.strftime("%Y-%m")) & (F.col("transaction_date") == F.lit(day))
    ).select(*LEDGER_TXN.fieldNames())


def file_layout(spark: SparkSession, path: str) -> DataFrame:
    """Data files, rows and planned scan partitions of a Parquet dataset.

    Files are counted from a listing that leaves their content alone, so files without rows
    count too; markers, checksums and hidden files are skipped by the reader.
    """
    data = spark.read.parquet(path)
    scan_partitions = data.rdd.getNumPartitions()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").count()
    return data.agg(
        F.lit(files).cast("bigint").alias("data_files"),
        F.count("*").cast("bigint").alias("row_count"),
        F.lit(scan_partitions).cast("bigint").alias("scan_partitions"),
    )


def compact_parquet(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_file_bytes: int = 256 * 1024 * 1024,
    mode: str = "errorifexists",
) -> DataFrame:
    """Rewrite a Parquet dataset into fewer, larger files with the same rows.

    The file count is derived from the source's own files: total bytes over the target
    file size, never more than the source had. Each new file is written by one task straight
    from its share of the source, about as many bytes as the file gets; nothing is shuffled.
    """
    source = spark.read.parquet(source_path)
    layout = (
        source.select("_metadata.file_path", "_metadata.file_size")
        .distinct()
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        .first()
    )
    files = int(layout["files"] or 0)
    total = int(layout["bytes"] or 0)
    wanted = max(1, min(files, -(-total // target_file_bytes)))
    source.coalesce(wanted).write.mode(mode).option("compression", "zstd").parquet(target_path)
    return spark.read.schema(source.schema).parquet(target_path)
