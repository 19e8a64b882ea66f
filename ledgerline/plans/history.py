"""Account features as they stood at earlier dates, for models that may learn only from what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import net_flow, side_sum, utc_date
from ledgerline.operators.spreading import spread_rows
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

ACCOUNT_FEATURE_HISTORY_SQL = """
WITH arrived AS (
  SELECT *, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS known_from
  FROM ledger_txn),
snapshots AS (
  SELECT s.known_from AS snapshot_date, max(a.transaction_date) - 90 AS cutoff
  FROM (SELECT DISTINCT known_from FROM arrived) s JOIN arrived a ON a.known_from <= s.known_from
  GROUP BY s.known_from)
SELECT snapshot_date, account_id_int, sum(transaction_amount * transaction_sign) AS balance, count(*) AS tx_count,
       sum(transaction_amount) FILTER (WHERE transaction_sign = 1) AS total_income,
       sum(transaction_amount) FILTER (WHERE transaction_sign = -1) AS total_expense,
       max(transaction_date) AS last_transaction_date
FROM snapshots JOIN arrived ON known_from <= snapshot_date AND transaction_date >= cutoff
GROUP BY snapshot_date, account_id_int
"""


def account_feature_history(ledger: DataFrame, days_back: int = 90) -> DataFrame:
    """Features per account on the first day of each month that follows a month with arrivals.

    A snapshot knows the legs that arrived (``loaded_at``, UTC) before its date, and uses those
    dated at most ``days_back`` days before the latest of them. Later arrivals change no earlier
    snapshot. Repeated legs count each time.

    A snapshot's legs have at most ``days_back`` + 1 dates. These are listed for each snapshot, so
    legs meet their snapshots by equal dates instead of in a search over ranges. The list grows
    with the months of the calendar only, never with the legs: it is broadcast.

    A leg counts in several snapshots, and most accounts have few legs in each. The sums that a
    task holds thus take more memory than its legs, so tasks get a bounded number of legs, those
    of one account and month together.
    """
    legs = ledger.select(
        "account_id_int",
        "transaction_date",
        "transaction_amount",
        "transaction_sign",
        F.add_months(F.trunc(utc_date("loaded_at"), "month"), 1).alias("known_from"),
    )
    latest = F.max(F.max("transaction_date")).over(Window.orderBy("known_from"))  # one row per month
    snapshots = legs.groupBy("known_from").agg(latest.alias("latest"))
    dates = F.explode(F.sequence(F.date_sub("latest", days_back), "latest"))
    covered = snapshots.select(F.col("known_from").alias("snapshot_date"), dates.alias("transaction_date"))
    spread = spread_rows(legs, "account_id_int", F.trunc("transaction_date", "month"))
    known = spread.join(F.broadcast(covered), "transaction_date").where(F.col("known_from") <= F.col("snapshot_date"))
    return known.groupBy("snapshot_date", "account_id_int").agg(
        net_flow().alias("balance"),
        F.count("*").alias("tx_count"),
        side_sum(1, zero_when_none=False).alias("total_income"),
        side_sum(-1, zero_when_none=False).alias("total_expense"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def account_feature_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return write_parquet(account_feature_history(wh.table("ledger_txn")), wh.output("account_feature_history"), mode="overwrite")
