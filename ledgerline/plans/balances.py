"""Balances of accounts over a period: mean, lowest, and days below zero."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import money, signed_amount
from ledgerline.sources.tables import Warehouse

PERIOD = _dt.date(2023, 1, 1), _dt.date(2023, 12, 31)

AVERAGE_ACCOUNT_BALANCES_SQL = """
WITH legs AS (
  SELECT DISTINCT ON (transaction_id_int) account_id_int, transaction_date AS d,
         coalesce(transaction_amount * transaction_sign, 0) AS moved
  FROM ledger_txn WHERE transaction_date <= DATE '2023-12-31'),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY)),
moves AS (
  SELECT account_id_int, greatest(d, DATE '2023-01-01') AS d, sum(moved) AS moved FROM legs GROUP BY ALL),
daily AS (
  SELECT a.account_id_int,
         sum(coalesce(m.moved, 0)) OVER (PARTITION BY a.account_id_int ORDER BY days.d) AS balance
  FROM (SELECT DISTINCT account_id_int FROM legs) a CROSS JOIN days
  LEFT JOIN moves m ON m.account_id_int = a.account_id_int AND m.d = days.d)
SELECT account_id_int, CAST(sum(balance) AS DOUBLE) / 365 AS average_balance, min(balance) AS lowest_balance,
       count(*) FILTER (WHERE balance < 0) AS overdrawn_days
FROM daily GROUP BY account_id_int
"""


def average_account_balances(ledger: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Daily balances of every account with a leg up to ``end``, summed up over ``start`` to ``end``.

    A balance holds from the day of one movement to the day before the next, so days without
    movement are counted, not built. All movement up to ``start`` is its first balance; an
    account that starts later has 0 until then. Repeated deliveries of a leg count once, and
    NULL amounts or signs add nothing. An account has at most one row per day of the period
    when it is put in order, also if a large share of all legs is on it.
    """
    legs = (
        ledger.where((F.col("transaction_month") <= end.strftime("%Y-%m")) & (F.col("transaction_date") <= F.lit(end)))
        .select("transaction_id_int", "account_id_int", "transaction_date", "transaction_amount", "transaction_sign")
        .dropDuplicates(["transaction_id_int"])
    )
    moved = legs.groupBy("account_id_int", F.greatest("transaction_date", F.lit(start)).alias("day")).agg(
        money(F.coalesce(F.sum(signed_amount()), F.lit(0))).alias("moved")
    )
    in_order = Window.partitionBy("account_id_int").orderBy("day")
    held = moved.select(
        "account_id_int",
        "day",
        money(F.sum("moved").over(in_order)).alias("balance"),
        F.datediff(F.lead("day", 1, end + _dt.timedelta(days=1)).over(in_order), "day").alias("days"),
    )
    before = F.when(F.min("day") > F.lit(start), F.lit(0))
    return held.groupBy("account_id_int").agg(
        (F.sum(F.col("balance") * F.col("days")).cast("double") / ((end - start).days + 1)).alias("average_balance"),
        money(F.least(F.min("balance"), before)).alias("lowest_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("overdrawn_days"),
    )


def average_account_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_account_balances(Warehouse(spark, tables_dir).table("ledger_txn"), *PERIOD)
