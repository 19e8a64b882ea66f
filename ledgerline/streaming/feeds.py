"""Streaming jobs over the side feeds: per-customer purchase state and running quality
counters of the raw payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import CLIENT_PAYMENTS, RETAIL_PURCHASES
from ledgerline.streaming.runner import (
    changelog_writer,
    landing_stream,
    latest_per_key,
    read_changelog,
    run_until_caught_up,
    use_rocksdb_state,
)

# --------------------------------------------------------------------------- last purchase state

PURCHASE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("purchases", T.LongType(), True),
        T.StructField("last_purchase_date", T.StringType(), True),
    ]
)


def last_purchase_stream(purchases: DataFrame) -> DataFrame:
    """Purchase count and latest purchase date per customer, repeated deliveries once.

    Deduplication on ``transaction_id`` keeps every id seen in the state store, so a
    copy delivered in a later batch is not counted again; the per-customer totals are
    then a running aggregation (update mode: changed customers only).
    """
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["transaction_id"])
        .groupBy("customer_id")
        .agg(F.count("*").alias("purchases"), F.max("date").alias("last_purchase_date"))
    )


def run_last_purchase_state(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    use_rocksdb_state(spark)
    state = last_purchase_stream(landing_stream(spark, landing, RETAIL_PURCHASES, files_per_batch))
    writer = state.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    run_until_caught_up(writer, out)
    return last_purchase_table(spark, out)


def last_purchase_table(spark: SparkSession, out: str) -> DataFrame:
    changelog = read_changelog(spark, out, PURCHASE_STATE_SCHEMA)
    return latest_per_key(changelog, ["customer_id"], ["purchases", "last_purchase_date"])


# --------------------------------------------------------------------------- payment feed counters

PAYMENT_TYPES = ["DEBIT", "CREDIT"]  # the transaction types the payment feed may carry
AMOUNT_RANGE = (0, 10_000_000)  # inclusive bounds of a valid payment amount

DQ_COUNT_COLUMNS = ["row_count", "null_amount", "out_of_range", "bad_type", "null_account"]
DQ_COUNTS_SCHEMA = T.StructType([T.StructField(c, T.LongType(), True) for c in DQ_COUNT_COLUMNS])


def _count_if(condition) -> F.Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def payment_dq_stream(payments: DataFrame) -> DataFrame:
    """One running row of quality counters over every payment received, repeats included.

    A global aggregation: each task reduces its rows to one partial row, so only a
    handful of rows meet in the final merge however large the feed.
    """
    amount = F.col("amount")
    low, high = AMOUNT_RANGE
    return payments.agg(
        F.count("*").alias("row_count"),
        _count_if(amount.isNull()).alias("null_amount"),
        _count_if(amount.isNotNull() & ((amount < low) | (amount > high))).alias("out_of_range"),
        _count_if(
            F.col("transaction_type").isNull() | ~F.col("transaction_type").isin(*PAYMENT_TYPES)
        ).alias("bad_type"),
        _count_if(F.col("account_id").isNull()).alias("null_account"),
    )


def run_payment_dq_counts(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    counts = payment_dq_stream(landing_stream(spark, landing, CLIENT_PAYMENTS, files_per_batch))
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    run_until_caught_up(writer, out)
    return payment_dq_table(spark, out)


def payment_dq_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest counters; zeros before anything has arrived."""
    latest = latest_per_key(read_changelog(spark, out, DQ_COUNTS_SCHEMA), [], DQ_COUNT_COLUMNS)
    return latest.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in DQ_COUNT_COLUMNS])
