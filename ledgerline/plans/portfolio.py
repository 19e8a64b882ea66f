"""Period-end views of the book: balances as of a date, documents and legs that miss
each other, and the agreement portfolio by product.

Each job reduces its large input per key inside the tasks before any shuffle, and joins
only the reduced tables with the master data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, signed_amount
from ledgerline.plans.ledger import latest_booking_date
from ledgerline.sources.tables import Warehouse

# --------------------------------------------------------------------------- balances as of a date

ACCOUNT_BALANCE_AS_OF_SQL = """
WITH a AS (SELECT make_date(CAST(year(max(transaction_date)) AS INTEGER) - 1, 12, 31) AS as_of FROM ledger_txn),
d AS (SELECT DISTINCT ON (transaction_id_int) l.* FROM ledger_txn l, a WHERE l.transaction_date <= a.as_of),
g AS (
  SELECT account_id_int, sum(transaction_amount * transaction_sign) AS balance, count(*) AS legs,
         max(transaction_date) AS last_movement_date
  FROM d GROUP BY account_id_int)
SELECT b.account_id_int, b.account_nbr, coalesce(g.balance, 0) AS balance, coalesce(g.legs, 0) AS legs,
       g.last_movement_date, b.final_date IS NULL OR b.final_date > a.as_of AS is_open
FROM bank_accounts b JOIN a ON b.start_date <= a.as_of
LEFT JOIN g ON g.account_id_int = b.account_id_int
"""


def account_balance_as_of(ledger: DataFrame, accounts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Balance of every account opened on or before ``as_of``, from its legs up to that date.

    Repeated deliveries of a leg count once. Accounts without legs show balance 0, zero
    legs and no last movement; ``is_open`` tells whether the account was still open.
    The month filter lets a month-partitioned ledger skip the months after ``as_of``.
    """
    legs = (
        ledger.where((F.col("transaction_month") <= as_of.strftime("%Y-%m")) & (F.col("transaction_date") <= F.lit(as_of)))
        .select("transaction_id_int", "account_id_int", "transaction_date", "transaction_amount", "transaction_sign")
        .dropDuplicates(["transaction_id_int"])
    )
    per_account = legs.groupBy("account_id_int").agg(
        F.sum(signed_amount()).alias("_balance"),
        F.count("*").alias("_legs"),
        F.max("transaction_date").alias("last_movement_date"),
    )
    opened = accounts.where(F.col("start_date") <= F.lit(as_of)).select(
        "account_id_int", "account_nbr", "final_date"
    )
    return opened.join(per_account, "account_id_int", "left").select(
        "account_id_int",
        "account_nbr",
        F.coalesce(F.col("_balance"), F.lit(0)).cast(MONEY).alias("balance"),
        F.coalesce(F.col("_legs"), F.lit(0)).cast("long").alias("legs"),
        "last_movement_date",
        (F.col("final_date").isNull() | (F.col("final_date") > F.lit(as_of))).alias("is_open"),
    )


def previous_year_end(day: _dt.date) -> _dt.date:
    return _dt.date(day.year - 1, 12, 31)


def account_balance_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances at the end of the year before the ledger's latest booking year."""
    wh = Warehouse(spark, tables_dir)
    ledger = wh.table("ledger_txn")
    latest = latest_booking_date(ledger)
    if latest is None:  # no legs: no year to close, no rows
        return account_balance_as_of(ledger, wh.table("bank_accounts"), _dt.date(1900, 12, 31)).where(F.lit(False))
    return account_balance_as_of(ledger, wh.table("bank_accounts"), previous_year_end(latest))


# --------------------------------------------------------------------------- documents against legs

DOCUMENT_LEG_GAPS_SQL = """
WITH g AS (SELECT document_id_int, count(*) AS legs, min(transaction_date) AS first_leg_date
           FROM ledger_txn GROUP BY document_id_int),
p AS (SELECT document_id_int, document_date FROM payment_docs)
SELECT coalesce(p.document_id_int, g.document_id_int) AS document_id_int,
       CASE WHEN g.document_id_int IS NULL THEN 'no_legs' ELSE 'no_document' END AS gap,
       p.document_date, coalesce(g.legs, 0) AS legs, g.first_leg_date
FROM p FULL OUTER JOIN g ON p.document_id_int = g.document_id_int
WHERE p.document_id_int IS NULL OR g.document_id_int IS NULL
"""


def document_leg_gaps(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Payment documents with no ledger leg (``no_legs``) and ledger document ids with
    no payment document (``no_document``), with the dates and leg counts each side has.

    The ledger is first reduced to one row per document id, so the outer join matches
    two tables of document size.
    """
    per_doc = ledger.groupBy(F.col("document_id_int").alias("_ledger_doc")).agg(
        F.count("*").alias("_legs"), F.min("transaction_date").alias("first_leg_date")
    )
    payments = docs.select(F.col("document_id_int").alias("_payment_doc"), "document_date")
    joined = payments.join(per_doc, F.col("_payment_doc") == F.col("_ledger_doc"), "full_outer")
    return joined.where(F.col("_payment_doc").isNull() | F.col("_ledger_doc").isNull()).select(
        F.coalesce("_payment_doc", "_ledger_doc").alias("document_id_int"),
        F.when(F.col("_ledger_doc").isNull(), F.lit("no_legs")).otherwise(F.lit("no_document")).alias("gap"),
        "document_date",
        F.coalesce(F.col("_legs"), F.lit(0)).cast("long").alias("legs"),
        "first_leg_date",
    )


def document_leg_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return document_leg_gaps(wh.table("ledger_txn"), wh.table("payment_docs"))


# --------------------------------------------------------------------------- agreement portfolio

AGREEMENT_PORTFOLIO_SUMMARY_SQL = """
WITH a AS (SELECT max(start_date) AS as_of FROM agreements),
s AS (
  SELECT g.*, g.start_date <= a.as_of AND (g.fact_final_date IS NULL OR g.fact_final_date > a.as_of) AS is_open,
         g.fact_final_date IS NOT NULL AND g.fact_final_date <= a.as_of AS is_closed,
         g.planned_final_date < a.as_of AS past_plan
  FROM agreements g, a WHERE g.start_date <= a.as_of)
SELECT product_id_int, agreement_type_id_int, count(*) AS agreements,
       count(*) FILTER (WHERE is_open) AS open,
       count(*) FILTER (WHERE is_closed) AS closed,
       count(*) FILTER (WHERE is_open AND past_plan) AS overdue,
       coalesce(sum(amount) FILTER (WHERE is_open), 0) AS open_amount,
       coalesce(sum(amount) FILTER (WHERE is_open AND past_plan), 0) AS overdue_amount
FROM s GROUP BY product_id_int, agreement_type_id_int
"""


def agreement_portfolio_summary(agreements: DataFrame, as_of: _dt.date) -> DataFrame:
    """Agreements started by ``as_of`` per (product, agreement type): how many, how many
    still open, closed, and open past their planned end (overdue), with the open and
    overdue amounts. An agreement without a planned end is never overdue."""
    day = F.lit(as_of)
    started = agreements.where(F.col("start_date") <= day)
    fact = F.col("fact_final_date")
    is_open = fact.isNull() | (fact > day)
    is_closed = fact.isNotNull() & (fact <= day)
    overdue = is_open & (F.col("planned_final_date") < day)
    zero = F.lit(0).cast(agreements.schema["amount"].dataType)
    return started.groupBy("product_id_int", "agreement_type_id_int").agg(
        F.count("*").alias("agreements"),
        F.count_if(is_open).alias("open"),
        F.count_if(is_closed).alias("closed"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("overdue"),
        F.coalesce(F.sum(F.when(is_open, F.col("amount"))), zero).alias("open_amount"),
        F.coalesce(F.sum(F.when(overdue, F.col("amount"))), zero).alias("overdue_amount"),
    )


def agreement_portfolio_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The portfolio on the latest agreement start date."""
    agreements = Warehouse(spark, tables_dir).table("agreements")
    as_of = agreements.agg(F.max("start_date")).first()[0]
    if as_of is None:  # no agreements: nothing to summarise
        return agreement_portfolio_summary(agreements, _dt.date(1, 1, 1)).where(F.lit(False))
    return agreement_portfolio_summary(agreements, as_of)
