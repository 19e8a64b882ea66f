"""Reconciliation jobs: what in the ledger and the master data does not add up.

All of them are single aggregations or anti/semi joins over the whole tables. Hot keys
(the clearing account, a repeated id) are handled by partial aggregation before the
shuffle, and joins against aggregated tables let adaptive execution split a skewed
partition of the large side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import money, month_key, normalized_name, side_sum, signed_amount, utc_date
from ledgerline.operators.joins import filter_by_keys
from ledgerline.operators.spreading import spread_rows
from ledgerline.sources.tables import Warehouse

LEDGER_ORPHAN_LEGS_SQL = """
SELECT transaction_id_int, account_id_int, document_id_int, transaction_date, transaction_amount, transaction_sign
FROM ledger_txn l
WHERE NOT EXISTS (SELECT 1 FROM bank_accounts b WHERE b.account_id_int = l.account_id_int)
"""


def ledger_orphan_legs(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs whose account id is not in the account table; every copy is reported.

    The unknown ids are found among the ledger's distinct account ids (aggregated
    inside each task first), so the legs themselves are never shuffled by account,
    where a clearing account would put a third of them into one task; they are then
    filtered against the usually small set of unknown ids.
    """
    known = accounts.select("account_id_int")
    unknown = ledger.select("account_id_int").distinct().join(known, "account_id_int", "left_anti")
    return filter_by_keys(ledger, unknown, "account_id_int").select(
        "transaction_id_int",
        "account_id_int",
        "document_id_int",
        "transaction_date",
        "transaction_amount",
        "transaction_sign",
    )


def ledger_orphan_legs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return ledger_orphan_legs(wh.table("ledger_txn"), wh.table("bank_accounts"))


DOCUMENT_BALANCE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_txn),
g AS (
  SELECT document_id_int, count(DISTINCT transaction_id_int) AS legs,
         sum(CASE WHEN transaction_amount IS NOT NULL AND transaction_sign IS NOT NULL
                  THEN transaction_amount * transaction_sign END) AS net,
         bool_or(transaction_amount IS NULL OR transaction_sign IS NULL) AS has_null
  FROM d GROUP BY document_id_int)
SELECT g.document_id_int, g.legs, g.net,
       EXISTS (SELECT 1 FROM payment_docs p WHERE p.document_id_int = g.document_id_int) AS in_docs
FROM g WHERE g.legs <> 2 OR g.has_null OR g.net <> 0
"""


def document_balance_check(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents whose distinct legs are not exactly two, carry NULLs or do not net to zero.

    The legs are hash-partitioned by document once; removing repeated legs, the distinct
    leg count and the per-document sums all group by the document (plus more keys), so
    they run inside those partitions without another shuffle. A document has two legs,
    so no partition is hot. Each of these steps holds the partition's keys in memory, so
    partitions have a bounded number of legs.
    """
    legs = ledger.select("document_id_int", "transaction_id_int", "transaction_amount", "transaction_sign")
    legs = spread_rows(legs, "document_id_int").dropDuplicates()
    per_doc = legs.groupBy("document_id_int").agg(
        F.count_distinct("transaction_id_int").alias("legs"),
        money(F.sum(signed_amount())).alias("net"),
        F.max(F.col("transaction_amount").isNull() | F.col("transaction_sign").isNull()).alias("_has_null"),
    )
    unbalanced = per_doc.where((F.col("legs") != 2) | F.col("_has_null") | (F.col("net") != 0))
    known = docs.select("document_id_int").distinct().withColumn("in_docs", F.lit(True))
    return unbalanced.join(known, "document_id_int", "left").select(
        "document_id_int", "legs", "net", F.coalesce("in_docs", F.lit(False)).alias("in_docs")
    )


def document_balance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return document_balance_check(wh.table("ledger_txn"), wh.table("payment_docs"))


LEDGER_DUPLICATE_DELIVERIES_SQL = """
SELECT transaction_id_int, count(*) AS copies, max(transaction_month) AS transaction_month
FROM ledger_txn GROUP BY transaction_id_int HAVING count(*) > 1
"""


def ledger_duplicate_deliveries(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy("transaction_id_int")
        .agg(F.count("*").alias("copies"), F.max("transaction_month").alias("transaction_month"))
        .where(F.col("copies") > 1)
    )


def ledger_duplicate_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_duplicate_deliveries(Warehouse(spark, tables_dir).table("ledger_txn"))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT transaction_month,
         datediff('day', transaction_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM ledger_txn)
SELECT transaction_month, count(*) AS row_count, count(*) FILTER (WHERE delay > 2) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY transaction_month
"""


def late_arrival_report(ledger: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Rows per booking month, the late ones among them and the longest delay in days."""
    delay = F.datediff(utc_date("loaded_at"), F.col("transaction_date"))
    return (
        ledger.select("transaction_month", delay.alias("_delay"))
        .groupBy("transaction_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("_delay") > lateness_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(Warehouse(spark, tables_dir).table("ledger_txn"))


CLOSE_DAYS = 2

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH t AS (
  SELECT transaction_id_int, min(loaded_at) AS arrived, any_value(account_id_int) AS account_id_int,
         any_value(transaction_date) AS day, min(transaction_amount) AS amount, min(transaction_sign) AS sign
  FROM ledger_txn GROUP BY transaction_id_int),
l AS (SELECT *, strftime(day, '%Y-%m') AS booking_month,
             CAST(timezone('UTC', arrived) AS DATE) > last_day(day) + {CLOSE_DAYS} AS late FROM t)
SELECT account_id_int, booking_month,
       coalesce(sum(amount) FILTER (WHERE sign = 1 AND NOT late), 0) AS closed_income,
       coalesce(sum(amount) FILTER (WHERE sign = -1 AND NOT late), 0) AS closed_expense,
       coalesce(sum(amount) FILTER (WHERE sign = 1), 0) AS income,
       coalesce(sum(amount) FILTER (WHERE sign = -1), 0) AS expense, count(*) FILTER (WHERE late) AS late_legs
FROM l GROUP BY account_id_int, booking_month HAVING count(*) FILTER (WHERE late) > 0
"""


def month_close_restatement(ledger: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Income and expense of an account's month as known at its close and as known now.

    A month closes ``close_days`` days after its last one, at midnight UTC. A leg that was
    delivered several times counts once and arrived with its first delivery. Only months with
    a leg that arrived after the close are returned.

    Legs are gathered by their id first, which spreads them evenly however busy an account is;
    sums per account and month are then built where the legs are. Nearly every leg has an id of
    its own to be held in memory, so partitions have a bounded number of legs.
    """
    same = {"account_id_int": "account_id_int", "transaction_date": "day", "transaction_amount": "amount", "transaction_sign": "sign"}
    delivered = spread_rows(ledger.select("transaction_id_int", "loaded_at", *same), "transaction_id_int")
    legs = delivered.groupBy("transaction_id_int").agg(
        F.min("loaded_at").alias("arrived"), *[F.any_value(c).alias(name) for c, name in same.items()]
    )
    late = utc_date("arrived") > F.date_add(F.last_day("day"), close_days)
    legs = legs.select("account_id_int", month_key("day").alias("booking_month"), "amount", "sign", late.alias("late"))
    in_time = F.when(~F.col("late"), F.col("amount"))
    months = legs.withColumn("in_time", in_time).groupBy("account_id_int", "booking_month").agg(
        side_sum(1, "in_time", "sign").alias("closed_income"),
        side_sum(-1, "in_time", "sign").alias("closed_expense"),
        side_sum(1, "amount", "sign").alias("income"),
        side_sum(-1, "amount", "sign").alias("expense"),
        F.count_if("late").alias("late_legs"),
    )
    return months.where("late_legs > 0")


def month_close_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts' months that changed after they were closed."""
    return month_close_restatement(Warehouse(spark, tables_dir).table("ledger_txn"))


def _norm_sql(c: str) -> str:
    inner = f"regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    return f"lower({inner})"


DUPLICATE_CONTRACTOR_PERSONS_SQL = f"""
WITH n AS (
  SELECT contractor_id_int,
         {_norm_sql('last_name')} || '|' || {_norm_sql('first_name')} || '|' ||
         coalesce({_norm_sql('middle_name')}, '') || '|' || strftime(birth_date, '%Y-%m-%d') AS person_key
  FROM contractors
  WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL),
g AS (SELECT person_key, count(DISTINCT contractor_id_int) AS group_size FROM n GROUP BY person_key
      HAVING count(DISTINCT contractor_id_int) >= 2)
SELECT DISTINCT n.contractor_id_int, n.person_key, g.group_size FROM n JOIN g ON g.person_key = n.person_key
"""


def person_key(contractors: DataFrame) -> DataFrame:
    """``(contractor_id_int, person_key)`` for persons with names and birth date."""
    persons = contractors.where(
        F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("birth_date").isNotNull()
    )
    key = F.concat_ws(
        "|",
        normalized_name("last_name"),
        normalized_name("first_name"),
        F.coalesce(normalized_name("middle_name"), F.lit("")),
        F.date_format("birth_date", "yyyy-MM-dd"),
    )
    return persons.select("contractor_id_int", key.alias("person_key")).distinct()


def duplicate_contractor_persons(contractors: DataFrame) -> DataFrame:
    """Contractor ids that share a normalised person key with another id."""
    keys = person_key(contractors)
    groups = (
        keys.groupBy("person_key")
        .agg(F.count_distinct("contractor_id_int").alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keys.join(groups, "person_key").select("contractor_id_int", "person_key", "group_size")


def duplicate_contractor_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_contractor_persons(Warehouse(spark, tables_dir).table("contractors"))


AGREEMENT_CLOSURE_STATUS_SQL = """
SELECT agreement_id_int, contractor_id_int,
       CASE WHEN fact_final_date IS NULL THEN 'open'
            WHEN planned_final_date IS NULL THEN 'unplanned'
            WHEN fact_final_date = planned_final_date THEN 'on_time'
            WHEN fact_final_date > planned_final_date THEN 'late'
            ELSE 'early' END AS status,
       CAST(datediff('day', planned_final_date, fact_final_date) AS INTEGER) AS delay_days
FROM agreements
"""


def agreement_closure_status(agreements: DataFrame) -> DataFrame:
    fact, planned = F.col("fact_final_date"), F.col("planned_final_date")
    status = (
        F.when(fact.isNull(), "open")
        .when(planned.isNull(), "unplanned")
        .when(fact == planned, "on_time")
        .when(fact > planned, "late")
        .otherwise("early")
    )
    return agreements.select(
        "agreement_id_int",
        "contractor_id_int",
        status.alias("status"),
        F.datediff(fact, planned).cast("int").alias("delay_days"),
    )


def agreement_closure_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_closure_status(Warehouse(spark, tables_dir).table("agreements"))


PROFILE_AS_OF = _dt.date(2025, 1, 1)
