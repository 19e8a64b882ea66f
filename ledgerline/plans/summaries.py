"""Stored summaries of ledger months that answer for any span of months.

A month's summary has a fixed largest size. It holds the number of legs, a sketch of the
accounts that moved, and a histogram of the amounts. Summaries of several months merge
into that of the whole span: an account active in several of them counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

#: Size of the account sketches: 2^14 registers, a standard error of 0.8%.
SKETCH_BITS = 14
#: Amounts in one histogram bin differ by at most this factor, so its middle is within 2% of all of them.
BIN_RATIO = 1.04
#: Amounts have six decimals; smaller ones than this are zero.
SMALLEST = 1e-6


def _bin(amount: Column) -> Column:
    """Number of an amount's bin: rising with the amount, 0 for zero, negative below it."""
    size = F.abs(amount.cast("double"))
    step = F.floor(F.log(size / SMALLEST) / math.log(BIN_RATIO) + 1e-9).cast("int") + 1
    return F.when(amount == 0, 0).otherwise(F.signum(amount.cast("double")).cast("int") * step)


def _middle(number: Column) -> Column:
    size = SMALLEST * F.pow(F.lit(BIN_RATIO), F.abs(number) - 0.5)
    return F.when(number == 0, 0.0).otherwise(F.signum(number.cast("double")) * size)


def month_summaries(ledger: DataFrame) -> DataFrame:
    """One row per month of ``transaction_date``: ``month`` (its first day), ``legs``,
    ``accounts`` (a sketch) and ``amounts`` (bins with their number of legs; NULLs are in none).

    Both groupings reduce the legs within their tasks, to one row per month and to at most a
    few thousand bins per month.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    bins = ledger.groupBy(month, _bin(F.col("transaction_amount")).alias("bin")).agg(F.count("*").alias("n"))
    amounts = bins.groupBy("month").agg(
        F.sum("n").alias("legs"), F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "n"))).alias("amounts")
    )
    accounts = ledger.groupBy(month).agg(F.hll_sketch_agg("account_id_int", SKETCH_BITS).alias("accounts"))
    return amounts.join(accounts, "month").select("month", "legs", "accounts", "amounts")


def span_figures(summaries: DataFrame, months: int = 12, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Figures of the spans of ``months`` calendar months that end with each summarised month.

    Returns ``last_month`` (``yyyy-MM``), ``legs`` (exact), ``active_accounts`` (estimated) and
    one column per quantile, such as ``p90``: within 2% of the smallest amount that at least
    that share of the amounts do not exceed. It is NULL in spans without amounts.
    """
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    spans = summaries.select(ends.alias("last"), "legs", "accounts", "amounts").join(
        summaries.select(F.col("month").alias("last")), "last", "left_semi"
    )
    totals = spans.groupBy("last").agg(
        F.sum("legs").alias("legs"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("active_accounts")
    )
    bins = spans.select("last", F.inline("amounts")).groupBy("last", "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("last")
    upto = F.sum("n").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    ranked = bins.select("last", "bin", upto.alias("upto"), F.sum("n").over(whole).alias("all"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    reached = [F.min(F.when(F.col("upto") >= F.col("all") * q - 1e-6, F.col("bin"))) for q in quantiles]
    found = ranked.groupBy("last").agg(*[_middle(bin_).alias(name) for bin_, name in zip(reached, names, strict=True)])
    return totals.join(found, "last", "left").select(F.date_format("last", "yyyy-MM").alias("last_month"), "legs", "active_accounts", *names)


def stored_month_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summary of every ledger month, then report each 12-month span from the stored ones."""
    wh = Warehouse(spark, tables_dir)
    summaries = month_summaries(wh.table("ledger_txn"))
    return span_figures(write_parquet(summaries, wh.output("month_summaries"), mode="overwrite"))
