"""Ledger jobs: statements, features, rankings, turnover and balances.

The ledger (``ledger_txn``) is the large, skewed table: one clearing account holds
about a tenth of all legs. Jobs therefore aggregate ledger legs per account (or per
account and day) *before* joining them to dimensions: the partial aggregation runs
map-side, so a hot account is reduced to one row per task before any shuffle, and the
following joins move one row per account instead of every leg.

Each job has a DataFrame-level function and a ``*_job(spark, tables_dir)`` entry that
reads the tables, derives default parameters from the data, writes the result where
the contract asks for it and returns the result DataFrame.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables; the
tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    as_date,
    money,
    month_bounds,
    net_flow,
    side_sum,
    signed_amount,
)
from ledgerline.operators.numbering import number_globally
from ledgerline.sources.files import scan_ledger_day, write_parquet
from ledgerline.sources.tables import Warehouse, job_dir, table_path

LEDGER_COLUMNS_11 = [
    "transaction_id_int",
    "transaction_id_char",
    "account_id_int",
    "account_id_char",
    "document_id_int",
    "document_id_char",
    "transaction_type_id_int",
    "transaction_type_id_char",
    "transaction_date",
    "transaction_amount",
    "transaction_sign",
]
DOCUMENT_COLUMNS_10 = [
    "document_id_int",
    "document_id_char",
    "payer_contractor_id_int",
    "payer_contractor_id_char",
    "payee_contractor_id_int",
    "payee_contractor_id_char",
    "document_nbr",
    "document_date",
    "document_type_id_int",
    "document_type_id_char",
]


# --------------------------------------------------------------------------- helpers


def latest_booking_date(ledger: DataFrame) -> _dt.date | None:
    return ledger.agg(F.max("transaction_date")).first()[0]


def period_end(table: DataFrame, column: str = "transaction_date") -> _dt.date:
    """Latest date of ``column``. Without rows it is today, so that a period up to it is an empty one."""
    return table.agg(F.coalesce(F.max(column), F.current_date())).first()[0]


def booking_year_period(ledger: DataFrame) -> tuple[_dt.date, _dt.date]:
    """Default period of the ledger jobs: 1 January of the latest booking year to the latest date."""
    end = period_end(ledger)
    return _dt.date(end.year, 1, 1), end


def in_period(ledger: DataFrame, start: _dt.date, end: _dt.date, *, inclusive: bool) -> DataFrame:
    """Legs dated in a period, plus the month bounds that prune month partitions."""
    m_lo, m_hi = month_bounds(start, end)
    d = F.col("transaction_date")
    dates = d.between(F.lit(start), F.lit(end)) if inclusive else (d > F.lit(start)) & (d < F.lit(end))
    return ledger.where(F.col("transaction_month").between(m_lo, m_hi) & dates)


def per_account_flows(legs: DataFrame) -> DataFrame:
    """Net flow and both sides per account; net NULL without legs with both values."""
    return legs.groupBy("account_id_int").agg(
        net_flow().alias("_net"),
        side_sum(1).alias("_income"),
        side_sum(-1).alias("_expense"),
    )


# --------------------------------------------------------------------------- Q2


TRANSACTION_TYPE_COUNTS_SQL = """
SELECT transaction_type_id_int, count(*) AS tran_qty
FROM ledger_txn GROUP BY transaction_type_id_int
"""


def transaction_type_counts(ledger: DataFrame) -> DataFrame:
    """Ledger legs per transaction type, NULL type as its own group."""
    return ledger.groupBy("transaction_type_id_int").agg(F.count("*").alias("tran_qty"))


def transaction_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    result = transaction_type_counts(wh.table("ledger_txn"))
    return write_parquet(result, wh.output("transaction_type_counts"), mode="overwrite")


# --------------------------------------------------------------------------- Q3


LEDGER_RANGE_NUMBERED_SQL = """
WITH p AS (SELECT make_date(year(max(transaction_date)), 1, 1) AS s, max(transaction_date) AS e FROM ledger_txn)
SELECT transaction_id_int, transaction_id_char, account_id_int, account_id_char, document_id_int,
       document_id_char, transaction_type_id_int, transaction_type_id_char, transaction_date,
       transaction_amount, transaction_sign,
       row_number() OVER (ORDER BY transaction_date, document_id_int, transaction_id_int) AS row_num
FROM ledger_txn, p
WHERE transaction_date > p.s AND transaction_date < p.e
"""


def ledger_range_numbered(
    ledger: DataFrame,
    start_date: _dt.date | str,
    end_date: _dt.date | str,
    partitions: int | None = None,
) -> DataFrame:
    """Legs booked strictly between the dates, numbered by (date, document, transaction)."""
    start, end = as_date(start_date), as_date(end_date)
    kept = in_period(ledger, start, end, inclusive=False).select(*LEDGER_COLUMNS_11)
    return number_globally(
        kept,
        "transaction_date",
        "document_id_int",
        ["transaction_id_int"],
        out="row_num",
        partitions=partitions,
    )


def ledger_range_numbered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    ledger = wh.table("ledger_txn")
    start, end = booking_year_period(ledger)
    return write_parquet(ledger_range_numbered(ledger, start, end), wh.output("ledger_range_numbered"), mode="overwrite")


# --------------------------------------------------------------------------- Q4


DOCUMENTS_NUMBERED_BY_PAYEE_SQL = """
WITH p AS (SELECT make_date(year(max(document_date)), 1, 1) AS s, max(document_date) AS e FROM payment_docs)
SELECT document_id_int, document_id_char, payer_contractor_id_int, payer_contractor_id_char,
       payee_contractor_id_int, payee_contractor_id_char, document_nbr, document_date,
       document_type_id_int, document_type_id_char,
       row_number() OVER (ORDER BY payee_contractor_id_int ASC NULLS FIRST, document_id_int) AS row_num
FROM payment_docs, p
WHERE document_date > p.s AND document_date < p.e
"""


def documents_numbered_by_payee(
    docs: DataFrame,
    start_date: _dt.date | str,
    end_date: _dt.date | str,
    partitions: int | None = None,
) -> DataFrame:
    """Documents dated strictly between the dates, numbered by payee (NULL first), then id."""
    start, end = as_date(start_date), as_date(end_date)
    m_lo, m_hi = month_bounds(start, end)
    d = F.col("document_date")
    kept = docs.where(
        F.col("document_month").between(m_lo, m_hi) & (d > F.lit(start)) & (d < F.lit(end))
    ).select(*DOCUMENT_COLUMNS_10)
    return number_globally(
        kept, "payee_contractor_id_int", "document_id_int", out="row_num", partitions=partitions
    )


def documents_numbered_by_payee_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    docs = wh.table("payment_docs")
    end = period_end(docs, "document_date")
    result = documents_numbered_by_payee(docs, _dt.date(end.year, 1, 1), end)
    return write_parquet(result, wh.output("documents_numbered_by_payee"), mode="overwrite")


# --------------------------------------------------------------------------- Q5


ACCOUNT_PREFIX_ACTIVITY_SQL = """
WITH p AS (SELECT account_nbr FROM bank_accounts WHERE account_nbr IS NOT NULL ORDER BY account_id_int LIMIT 1),
acc AS (SELECT b.account_id_int FROM bank_accounts b, p WHERE substr(b.account_nbr, 1, 5) = substr(p.account_nbr, 1, 5))
SELECT l.account_id_int,
       row_number() OVER (PARTITION BY l.account_id_int ORDER BY l.transaction_date DESC) AS row_n
FROM ledger_txn l JOIN acc ON acc.account_id_int = l.account_id_int
"""


NUMBERS_PER_CHUNK = 1_000_000


def account_prefix_activity(
    ledger: DataFrame, accounts: DataFrame, account_nbr: str, chunk: int = NUMBERS_PER_CHUNK
) -> DataFrame:
    """(account, row_n) for every leg of the accounts whose number starts like ``account_nbr``.

    Only the account and the number are output, so an account with k legs yields
    (account, 1..k) whatever the order within it. The numbers are generated from
    counts per (account, day), each day's numbers continuing the newer days' count.
    Each day's range is cut into chunks of at most ``chunk`` numbers and the chunks
    are shuffled before they are expanded, so a hot account, or a hot day of it, is
    expanded by many tasks instead of the one that held its window.
    """
    prefix = account_nbr[:5]
    matching = accounts.where(F.substring("account_nbr", 1, 5) == F.lit(prefix)).select("account_id_int")
    per_day = (
        ledger.groupBy("account_id_int", "transaction_date")
        .agg(F.count("*").alias("_n"))
        .join(matching, "account_id_int", "left_semi")
    )
    newer = (
        Window.partitionBy("account_id_int")
        .orderBy(F.col("transaction_date").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_day.withColumn("_before", F.coalesce(F.sum("_n").over(newer), F.lit(0)).cast("bigint"))
    pieces = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))
    chunks = offsets.select(
        "account_id_int", "transaction_date", "_before", "_n", F.explode(pieces).alias("_c")
    ).repartition("account_id_int", "transaction_date", "_c")
    first = F.col("_before") + F.col("_c") * chunk + 1
    last = F.least(F.col("_before") + F.col("_n"), first + (chunk - 1))
    return chunks.select("account_id_int", F.explode(F.sequence(first, last)).alias("row_n"))


def account_prefix_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    accounts = wh.table("bank_accounts")
    nbr = (
        accounts.where(F.col("account_nbr").isNotNull())
        .orderBy("account_id_int")
        .select("account_nbr")
        .first()[0]
    )
    result = account_prefix_activity(wh.table("ledger_txn"), accounts, nbr)
    return write_parquet(result, wh.output("account_prefix_activity"), mode="overwrite")


# --------------------------------------------------------------------------- Q6


STATEMENT_PARAMS_SQL = """
cand AS (
  SELECT c.contractor_id_int, c.last_name, c.first_name, c.middle_name, c.birth_date,
         count(DISTINCT b.account_id_int) AS n, min(b.account_id_int) AS first_account
  FROM contractors c
  JOIN contractor_types t ON t.contractor_type_id_int = c.contractor_type_id_int
  JOIN agreements a ON a.contractor_id_int = c.contractor_id_int
  JOIN bank_accounts b ON b.agreement_id_int = a.agreement_id_int
  WHERE c.last_name IS NOT NULL AND c.first_name IS NOT NULL AND c.middle_name IS NOT NULL
    AND c.birth_date IS NOT NULL
  GROUP BY ALL ORDER BY n DESC, c.contractor_id_int LIMIT 1),
p AS (
  SELECT cand.last_name AS ln, cand.first_name AS fn, cand.middle_name AS mn, cand.birth_date AS bd,
         split_part(aty.name, '_', 1) AS acctp,
         (SELECT max(transaction_date) FROM ledger_txn) + 1 AS doc_start,
         (SELECT make_date(year(max(transaction_date)), 1, 1) FROM ledger_txn) AS s,
         (SELECT max(transaction_date) FROM ledger_txn) AS e
  FROM cand
  JOIN bank_accounts b ON b.account_id_int = cand.first_account
  JOIN account_types aty ON aty.account_type_id_int = b.account_type_id_int)
"""

ACCOUNT_STATEMENT_SQL = (
    "WITH "
    + STATEMENT_PARAMS_SQL
    + """
SELECT c.contractor_id_int, concat_ws(' ', c.last_name, c.first_name, c.middle_name) AS full_name,
       c.birth_date, t.name AS contractor_type, a.agreement_nbr, a.start_date, a.planned_final_date,
       a.fact_final_date, aty.name AS account_type, b.account_nbr,
       sum(l.transaction_amount * l.transaction_sign) AS result_amount,
       coalesce(sum(CASE WHEN l.transaction_sign = 1 THEN l.transaction_amount END), 0) AS income_amount,
       coalesce(sum(CASE WHEN l.transaction_sign = -1 THEN l.transaction_amount END), 0) AS expense_amount
FROM p
JOIN contractors c ON c.last_name = p.ln AND c.first_name = p.fn AND c.middle_name = p.mn AND c.birth_date = p.bd
JOIN contractor_types t ON t.contractor_type_id_int = c.contractor_type_id_int
JOIN agreements a ON a.contractor_id_int = c.contractor_id_int AND a.start_date < p.doc_start
JOIN bank_accounts b ON b.agreement_id_int = a.agreement_id_int
JOIN account_types aty ON aty.account_type_id_int = b.account_type_id_int AND aty.name LIKE p.acctp || '%'
LEFT JOIN ledger_txn l ON l.account_id_int = b.account_id_int AND l.transaction_date BETWEEN p.s AND p.e
GROUP BY c.contractor_id_int, c.last_name, c.first_name, c.middle_name, c.birth_date, t.name,
         a.agreement_nbr, a.start_date, a.planned_final_date, a.fact_final_date, aty.name, b.account_nbr
"""
)


def account_statement(
    contractors: DataFrame,
    contractor_types: DataFrame,
    agreements: DataFrame,
    accounts: DataFrame,
    account_types: DataFrame,
    ledger: DataFrame,
    *,
    last_name: str,
    first_name: str,
    middle_name: str,
    birth_date: _dt.date | str,
    acctp_name: str,
    document_start_date: _dt.date | str,
    tx_start: _dt.date | str,
    tx_end: _dt.date | str,
) -> DataFrame:
    """Statement of one customer's accounts of a type family over ``tx_start..tx_end``.

    Parameters enter the plan as literals. Idle accounts stay in the result with a
    NULL net flow and zero income and expense.
    """
    tx_start, tx_end = as_date(tx_start), as_date(tx_end)
    person = contractors.where(
        (F.col("last_name") == F.lit(last_name))
        & (F.col("first_name") == F.lit(first_name))
        & (F.col("middle_name") == F.lit(middle_name))
        & (F.col("birth_date") == F.lit(as_date(birth_date)))
    ).join(
        contractor_types.select("contractor_type_id_int", F.col("name").alias("contractor_type")),
        "contractor_type_id_int",
    )
    owned = (
        person.join(
            agreements.where(F.col("start_date") < F.lit(as_date(document_start_date))).select(
                "agreement_id_int",
                "contractor_id_int",
                "agreement_nbr",
                "start_date",
                "planned_final_date",
                "fact_final_date",
            ),
            "contractor_id_int",
        )
        .join(
            accounts.select("account_id_int", "agreement_id_int", "account_nbr", "account_type_id_int"),
            "agreement_id_int",
        )
        .join(
            account_types.where(F.col("name").like(acctp_name + "%")).select(
                "account_type_id_int", F.col("name").alias("account_type")
            ),
            "account_type_id_int",
        )
    )
    # One customer's accounts are few. Read back from storage, their size is known, so Spark
    # broadcasts them to the ledger scan instead of shuffling a period of legs.
    owned = write_parquet(owned, job_dir(ledger.sparkSession, "statement_accounts", uuid.uuid4().hex))
    legs = in_period(ledger, tx_start, tx_end, inclusive=True).join(
        owned.select("account_id_int"), "account_id_int", "left_semi"
    )
    keys = [
        "contractor_id_int",
        "last_name",
        "first_name",
        "middle_name",
        "birth_date",
        "contractor_type",
        "agreement_nbr",
        "start_date",
        "planned_final_date",
        "fact_final_date",
        "account_type",
        "account_nbr",
    ]
    return (
        owned.join(per_account_flows(legs), "account_id_int", "left")
        .groupBy(*keys)
        .agg(
            money(F.sum("_net")).alias("result_amount"),
            money(F.coalesce(F.sum("_income"), F.lit(0))).alias("income_amount"),
            money(F.coalesce(F.sum("_expense"), F.lit(0))).alias("expense_amount"),
        )
        .select(
            "contractor_id_int",
            F.concat_ws(" ", "last_name", "first_name", "middle_name").alias("full_name"),
            "birth_date",
            "contractor_type",
            "agreement_nbr",
            "start_date",
            "planned_final_date",
            "fact_final_date",
            "account_type",
            "account_nbr",
            "result_amount",
            "income_amount",
            "expense_amount",
        )
    )


def statement_defaults(wh: Warehouse) -> dict:
    """Parameters of a statement that returns rows: the named customer with the most accounts.

    The type family is that of the customer's first account; agreements up to the last
    booking date count; the period is the latest booking year.
    """
    c = wh.table("contractors")
    named = c.where(
        F.col("last_name").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("middle_name").isNotNull()
        & F.col("birth_date").isNotNull()
    ).join(wh.table("contractor_types").select("contractor_type_id_int"), "contractor_type_id_int")
    best = (
        named.join(wh.table("agreements").select("agreement_id_int", "contractor_id_int"), "contractor_id_int")
        .join(wh.table("bank_accounts").select("account_id_int", "agreement_id_int"), "agreement_id_int")
        .groupBy("contractor_id_int", "last_name", "first_name", "middle_name", "birth_date")
        .agg(F.count_distinct("account_id_int").alias("n"), F.min("account_id_int").alias("first_account"))
        .orderBy(F.col("n").desc(), "contractor_id_int")
        .first()
    )
    family = (
        wh.table("bank_accounts")
        .where(F.col("account_id_int") == best["first_account"])
        .select("account_type_id_int")
        .join(wh.table("account_types").select("account_type_id_int", "name"), "account_type_id_int")
        .select(F.substring_index("name", "_", 1))
        .first()[0]
    )
    start, end = booking_year_period(wh.table("ledger_txn"))
    return {
        "last_name": best["last_name"],
        "first_name": best["first_name"],
        "middle_name": best["middle_name"],
        "birth_date": best["birth_date"],
        "acctp_name": family,
        "document_start_date": end + _dt.timedelta(days=1),
        "tx_start": start,
        "tx_end": end,
    }


def account_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    result = account_statement(
        wh.table("contractors"),
        wh.table("contractor_types"),
        wh.table("agreements"),
        wh.table("bank_accounts"),
        wh.table("account_types"),
        wh.table("ledger_txn"),
        **statement_defaults(wh),
    )
    return write_parquet(result, wh.output("account_statement"), mode="overwrite")


BULK_PARAMS_SQL = """
p AS (
  SELECT split_part(aty.name, '_', 1) AS acctp,
         (SELECT max(transaction_date) FROM ledger_txn) + 1 AS doc_start,
         (SELECT make_date(year(max(transaction_date)), 1, 1) FROM ledger_txn) AS s,
         (SELECT max(transaction_date) FROM ledger_txn) AS e
  FROM bank_accounts b JOIN account_types aty ON aty.account_type_id_int = b.account_type_id_int
  ORDER BY b.account_id_int LIMIT 1)
"""

BULK_ACCOUNT_STATEMENTS_SQL = (
    "WITH "
    + BULK_PARAMS_SQL
    + """
SELECT a.contractor_id_int, a.agreement_id_int, b.account_id_int,
       sum(l.transaction_amount * l.transaction_sign) AS result_amount,
       coalesce(sum(CASE WHEN l.transaction_sign = 1 THEN l.transaction_amount END), 0) AS income_amount,
       coalesce(sum(CASE WHEN l.transaction_sign = -1 THEN l.transaction_amount END), 0) AS expense_amount
FROM p
JOIN contractors c ON TRUE
JOIN agreements a ON a.contractor_id_int = c.contractor_id_int AND a.start_date < p.doc_start
JOIN bank_accounts b ON b.agreement_id_int = a.agreement_id_int
JOIN account_types aty ON aty.account_type_id_int = b.account_type_id_int AND aty.name LIKE p.acctp || '%'
LEFT JOIN ledger_txn l ON l.account_id_int = b.account_id_int AND l.transaction_date BETWEEN p.s AND p.e
GROUP BY a.contractor_id_int, a.agreement_id_int, b.account_id_int
"""
)


def bulk_account_statements(
    contractors: DataFrame,
    agreements: DataFrame,
    accounts: DataFrame,
    account_types: DataFrame,
    ledger: DataFrame,
    *,
    acctp_name: str,
    document_start_date: _dt.date | str,
    tx_start: _dt.date | str,
    tx_end: _dt.date | str,
) -> DataFrame:
    """Statements of every customer at once, one row per (contractor, agreement, account)."""
    tx_start, tx_end = as_date(tx_start), as_date(tx_end)
    owned = (
        agreements.where(F.col("start_date") < F.lit(as_date(document_start_date)))
        .select("agreement_id_int", "contractor_id_int")
        .join(contractors.select("contractor_id_int"), "contractor_id_int", "left_semi")
        .join(accounts.select("account_id_int", "agreement_id_int", "account_type_id_int"), "agreement_id_int")
        .join(
            account_types.where(F.col("name").like(acctp_name + "%")).select("account_type_id_int"),
            "account_type_id_int",
            "left_semi",
        )
    )
    flows = per_account_flows(in_period(ledger, tx_start, tx_end, inclusive=True))
    return owned.join(flows, "account_id_int", "left").select(
        "contractor_id_int",
        "agreement_id_int",
        "account_id_int",
        F.col("_net").alias("result_amount"),
        F.coalesce("_income", F.lit(0)).cast("decimal(38,6)").alias("income_amount"),
        F.coalesce("_expense", F.lit(0)).cast("decimal(38,6)").alias("expense_amount"),
    )


def bulk_account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    family = (
        wh.table("bank_accounts")
        .select("account_id_int", "account_type_id_int")
        .join(wh.table("account_types").select("account_type_id_int", "name"), "account_type_id_int")
        .orderBy("account_id_int")
        .select(F.substring_index("name", "_", 1))
        .first()[0]
    )
    start, end = booking_year_period(wh.table("ledger_txn"))
    return bulk_account_statements(
        wh.table("contractors"),
        wh.table("agreements"),
        wh.table("bank_accounts"),
        wh.table("account_types"),
        wh.table("ledger_txn"),
        acctp_name=family,
        document_start_date=end + _dt.timedelta(days=1),
        tx_start=start,
        tx_end=end,
    )


# --------------------------------------------------------------------------- features


ACCOUNT_FEATURES_SQL = """
WITH cut AS (SELECT max(transaction_date) - 90 AS c FROM ledger_txn),
f AS (
  SELECT account_id_int, sum(transaction_amount * transaction_sign) AS balance, count(*) AS tx_count,
         sum(CASE WHEN transaction_sign = 1 THEN transaction_amount END) AS total_income,
         sum(CASE WHEN transaction_sign = -1 THEN transaction_amount END) AS total_expense,
         max(transaction_date) AS last_transaction_date
  FROM ledger_txn, cut WHERE transaction_date >= cut.c GROUP BY account_id_int)
SELECT f.*, b.agreement_id_int, b.account_nbr, b.account_type_id_int, c.contractor_id_int,
       c.last_name, c.first_name, c.middle_name, c.birth_date
FROM f
LEFT JOIN bank_accounts b ON b.account_id_int = f.account_id_int
LEFT JOIN agreements a ON a.agreement_id_int = b.agreement_id_int
LEFT JOIN contractors c ON c.contractor_id_int = a.contractor_id_int
"""

FEATURE_COLUMNS = [
    "account_id_int",
    "balance",
    "tx_count",
    "total_income",
    "total_expense",
    "last_transaction_date",
    "agreement_id_int",
    "account_nbr",
    "account_type_id_int",
    "contractor_id_int",
    "last_name",
    "first_name",
    "middle_name",
    "birth_date",
]


def recent_window(ledger: DataFrame, days_back: int = 90) -> DataFrame:
    """Legs dated on or after (latest booking date - ``days_back``): days_back + 1 dates.

    The cutoff is anchored on the data, not the clock, so late rows are picked up by
    recomputing. An empty ledger gives an empty frame. The cutoff becomes a literal,
    so it also prunes month partitions.
    """
    latest = latest_booking_date(ledger)
    if latest is None:
        return ledger.limit(0)
    cutoff = latest - _dt.timedelta(days=days_back)
    return ledger.where(
        (F.col("transaction_month") >= cutoff.strftime("%Y-%m")) & (F.col("transaction_date") >= F.lit(cutoff))
    )


def account_features_from(
    recent: DataFrame, accounts: DataFrame, agreements: DataFrame, contractors: DataFrame
) -> DataFrame:
    """Per-account features of already windowed legs, with account and customer attributes."""
    features = recent.groupBy("account_id_int").agg(
        net_flow().alias("balance"),
        F.count("*").alias("tx_count"),
        side_sum(1, zero_when_none=False).alias("total_income"),
        side_sum(-1, zero_when_none=False).alias("total_expense"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    owners = agreements.select("agreement_id_int", F.col("contractor_id_int").alias("_owner")).join(
        contractors.select(
            F.col("contractor_id_int").alias("_owner"),
            "contractor_id_int",
            "last_name",
            "first_name",
            "middle_name",
            "birth_date",
        ),
        "_owner",
    )
    return (
        features.join(
            accounts.select("account_id_int", "agreement_id_int", "account_nbr", "account_type_id_int"),
            "account_id_int",
            "left",
        )
        .join(owners.drop("_owner"), "agreement_id_int", "left")
        .select(*FEATURE_COLUMNS)
    )


def account_features(
    ledger: DataFrame,
    accounts: DataFrame,
    agreements: DataFrame,
    contractors: DataFrame,
    days_back: int = 90,
) -> DataFrame:
    return account_features_from(recent_window(ledger, days_back), accounts, agreements, contractors)


def account_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features over the last 90 days from the catalog tables, saved as the feature table."""
    wh = Warehouse(spark, tables_dir)
    result = account_features(
        wh.catalog_table("ledger_txn"),
        wh.catalog_table("bank_accounts"),
        wh.catalog_table("agreements"),
        wh.catalog_table("contractors"),
    )
    return write_parquet(result, wh.output("account_features"), mode="overwrite", compression="zstd")


# --------------------------------------------------------------------------- per-account facts


LATEST_TRANSACTION_PER_ACCOUNT_SQL = """
SELECT DISTINCT ON (account_id_int) account_id_int, transaction_id_int, transaction_date,
       transaction_amount, transaction_sign, document_id_int
FROM ledger_txn ORDER BY account_id_int, transaction_date DESC, transaction_id_int DESC
"""


def latest_transaction_per_account(ledger: DataFrame) -> DataFrame:
    """The newest leg of each account; ties go to the highest transaction id.

    ``max`` over a struct compares field by field, so it is an ordinary partial
    aggregate: no window, no sort of a hot account's legs in one task.
    """
    latest = ledger.groupBy("account_id_int").agg(
        F.max(
            F.struct(
                "transaction_date",
                "transaction_id_int",
                "transaction_amount",
                "transaction_sign",
                "document_id_int",
            )
        ).alias("_t")
    )
    return latest.select(
        "account_id_int",
        "_t.transaction_id_int",
        "_t.transaction_date",
        "_t.transaction_amount",
        "_t.transaction_sign",
        "_t.document_id_int",
    )


def latest_transaction_per_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_transaction_per_account(Warehouse(spark, tables_dir).table("ledger_txn"))


LEDGER_GLOBAL_STATS_SQL = """
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       CAST(avg(transaction_amount) AS DOUBLE) AS mean_amount, count(*) AS row_count
FROM ledger_txn
"""


def ledger_global_stats(ledger: DataFrame) -> DataFrame:
    return ledger.agg(
        F.min("transaction_date").alias("min_date"),
        F.max("transaction_date").alias("max_date"),
        F.avg("transaction_amount").cast("double").alias("mean_amount"),
        F.count("*").alias("row_count"),
    )


def ledger_global_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_global_stats(Warehouse(spark, tables_dir).table("ledger_txn"))


PARQUET_DAY_SCAN_SQL = """
SELECT * FROM ledger_txn WHERE transaction_date = (SELECT max(transaction_date) FROM ledger_txn)
"""


def parquet_day_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One booking day (the latest) read straight from the ledger's Parquet files."""
    wh = Warehouse(spark, tables_dir)
    day = period_end(wh.table("ledger_txn"))
    return scan_ledger_day(spark, table_path(tables_dir, "ledger_txn"), day)


ACCOUNT_AMOUNT_SUM_SQL = """
SELECT account_id_int, sum(transaction_amount) AS total_amount, count(*) AS legs
FROM ledger_txn GROUP BY account_id_int
"""


def account_amount_sum(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("account_id_int").agg(
        money(F.sum("transaction_amount")).alias("total_amount"), F.count("*").alias("legs")
    )


def account_amount_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_amount_sum(Warehouse(spark, tables_dir).table("ledger_txn"))


MONTHLY_ACCOUNT_TURNOVER_SQL = """
SELECT account_id_int, transaction_month,
       coalesce(sum(CASE WHEN transaction_sign = 1 THEN transaction_amount END), 0) AS income,
       coalesce(sum(CASE WHEN transaction_sign = -1 THEN transaction_amount END), 0) AS expense,
       coalesce(sum(CASE WHEN transaction_sign = 1 THEN transaction_amount END), 0)
         - coalesce(sum(CASE WHEN transaction_sign = -1 THEN transaction_amount END), 0) AS net,
       count(*) AS legs
FROM ledger_txn GROUP BY account_id_int, transaction_month
"""


def monthly_account_turnover(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy("account_id_int", "transaction_month")
        .agg(side_sum(1).alias("income"), side_sum(-1).alias("expense"), F.count("*").alias("legs"))
        .select(
            "account_id_int",
            "transaction_month",
            "income",
            "expense",
            money(F.col("income") - F.col("expense")).alias("net"),
            "legs",
        )
    )


def monthly_account_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_account_turnover(Warehouse(spark, tables_dir).table("ledger_txn"))


RUNNING_ACCOUNT_BALANCE_SQL = """
WITH d AS (
  SELECT account_id_int, transaction_date,
         coalesce(sum(transaction_amount * transaction_sign), 0) AS day_net
  FROM ledger_txn GROUP BY account_id_int, transaction_date)
SELECT account_id_int, transaction_date, day_net,
       sum(day_net) OVER (PARTITION BY account_id_int ORDER BY transaction_date) AS closing_balance
FROM d
"""


def running_account_balance(ledger: DataFrame) -> DataFrame:
    """Closing balance per account and day it moved.

    Legs are first summed per (account, day); the running sum then walks at most one
    row per day of an account, so even the clearing account's window is small.
    """
    daily = ledger.groupBy("account_id_int", "transaction_date").agg(
        money(F.coalesce(F.sum(signed_amount()), F.lit(0))).alias("day_net")
    )
    upto = (
        Window.partitionBy("account_id_int")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("closing_balance", money(F.sum("day_net").over(upto)))


def running_account_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_account_balance(Warehouse(spark, tables_dir).table("ledger_txn"))


CONTRACTOR_NET_POSITION_SQL = """
SELECT a.contractor_id_int, count(DISTINCT l.account_id_int) AS accounts, count(*) AS legs,
       coalesce(sum(l.transaction_amount * l.transaction_sign), 0) AS net
FROM ledger_txn l
JOIN bank_accounts b ON b.account_id_int = l.account_id_int
JOIN agreements a ON a.agreement_id_int = b.agreement_id_int
WHERE a.contractor_id_int IS NOT NULL
GROUP BY a.contractor_id_int
"""


def contractor_net_position(
    ledger: DataFrame, accounts: DataFrame, agreements: DataFrame
) -> DataFrame:
    per_account = ledger.groupBy("account_id_int").agg(
        F.count("*").alias("_legs"), F.sum(signed_amount()).alias("_net")
    )
    owner = (
        accounts.select("account_id_int", "agreement_id_int")
        .join(agreements.select("agreement_id_int", "contractor_id_int"), "agreement_id_int")
        .where(F.col("contractor_id_int").isNotNull())
    )
    return (
        per_account.join(owner, "account_id_int")
        .groupBy("contractor_id_int")
        .agg(
            F.count_distinct("account_id_int").alias("accounts"),
            F.sum("_legs").cast("bigint").alias("legs"),
            money(F.coalesce(F.sum("_net"), F.lit(0))).alias("net"),
        )
    )


def contractor_net_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return contractor_net_position(wh.table("ledger_txn"), wh.table("bank_accounts"), wh.table("agreements"))


COUNTERPARTY_FLOWS_SQL = """
WITH credit AS (SELECT DISTINCT * FROM ledger_txn WHERE transaction_sign = 1),
per_doc AS (SELECT document_id_int, sum(transaction_amount) AS amt FROM credit GROUP BY document_id_int)
SELECT d.payer_contractor_id_int, d.payee_contractor_id_int, count(*) AS documents, sum(per_doc.amt) AS amount
FROM payment_docs d JOIN per_doc ON per_doc.document_id_int = d.document_id_int
GROUP BY d.payer_contractor_id_int, d.payee_contractor_id_int
"""


def counterparty_flows(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Documents and credited money per (payer, payee) pair.

    Copies of a leg share its transaction id, so deduplicating the projected credit
    legs is deduplicating rows, with a much narrower shuffle.
    """
    credit = (
        ledger.where(F.col("transaction_sign") == 1)
        .select("document_id_int", "transaction_id_int", "transaction_amount")
        .dropDuplicates()
        .groupBy("document_id_int")
        .agg(F.sum("transaction_amount").alias("_amount"))
    )
    return (
        docs.select("document_id_int", "payer_contractor_id_int", "payee_contractor_id_int")
        .join(credit, "document_id_int")
        .groupBy("payer_contractor_id_int", "payee_contractor_id_int")
        .agg(F.count("*").alias("documents"), money(F.sum("_amount")).alias("amount"))
    )


def counterparty_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return counterparty_flows(wh.table("payment_docs"), wh.table("ledger_txn"))


DAILY_LEDGER_TOTALS_SQL = """
SELECT transaction_date, count(*) AS legs, count(DISTINCT document_id_int) AS documents,
       coalesce(sum(CASE WHEN transaction_sign = 1 THEN transaction_amount END), 0) AS income,
       coalesce(sum(CASE WHEN transaction_sign = -1 THEN transaction_amount END), 0) AS expense
FROM ledger_txn GROUP BY transaction_date
"""


def daily_ledger_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("transaction_date").agg(
        F.count("*").alias("legs"),
        F.count_distinct("document_id_int").alias("documents"),
        side_sum(1).alias("income"),
        side_sum(-1).alias("expense"),
    )


def daily_ledger_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ledger_totals(Warehouse(spark, tables_dir).table("ledger_txn"))


ACCOUNT_TYPE_MONTHLY_TURNOVER_SQL = """
SELECT l.transaction_month, t.name AS account_type, count(*) AS legs,
       coalesce(sum(CASE WHEN l.transaction_sign = 1 THEN l.transaction_amount END), 0) AS income,
       coalesce(sum(CASE WHEN l.transaction_sign = -1 THEN l.transaction_amount END), 0) AS expense
FROM ledger_txn l
LEFT JOIN bank_accounts b ON b.account_id_int = l.account_id_int
LEFT JOIN account_types t ON t.account_type_id_int = b.account_type_id_int
GROUP BY l.transaction_month, t.name
"""


def account_type_monthly_turnover(ledger: DataFrame, accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    per_account_month = ledger.groupBy("account_id_int", "transaction_month").agg(
        F.count("*").alias("_legs"),
        F.sum(F.when(F.col("transaction_sign") == 1, F.col("transaction_amount"))).alias("_in"),
        F.sum(F.when(F.col("transaction_sign") == -1, F.col("transaction_amount"))).alias("_out"),
    )
    typed = per_account_month.join(
        accounts.select("account_id_int", "account_type_id_int"), "account_id_int", "left"
    ).join(
        account_types.select("account_type_id_int", F.col("name").alias("account_type")),
        "account_type_id_int",
        "left",
    )
    return typed.groupBy("transaction_month", "account_type").agg(
        F.sum("_legs").cast("bigint").alias("legs"),
        money(F.coalesce(F.sum("_in"), F.lit(0))).alias("income"),
        money(F.coalesce(F.sum("_out"), F.lit(0))).alias("expense"),
    )


def account_type_monthly_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return account_type_monthly_turnover(wh.table("ledger_txn"), wh.table("bank_accounts"), wh.table("account_types"))


IDLE_ACCOUNTS_IN_PERIOD_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', max(transaction_date)) AS DATE) AS s, max(transaction_date) AS e FROM ledger_txn)
SELECT b.account_id_int, b.account_nbr, b.account_type_id_int, b.start_date, b.final_date
FROM bank_accounts b, p
WHERE b.start_date <= p.e AND (b.final_date IS NULL OR b.final_date >= p.s)
  AND NOT EXISTS (SELECT 1 FROM ledger_txn l WHERE l.account_id_int = b.account_id_int
                  AND l.transaction_date BETWEEN p.s AND p.e)
"""


def idle_accounts_in_period(
    accounts: DataFrame, ledger: DataFrame, start: _dt.date | str, end: _dt.date | str
) -> DataFrame:
    start, end = as_date(start), as_date(end)
    open_accounts = accounts.where(
        (F.col("start_date") <= F.lit(end)) & (F.col("final_date").isNull() | (F.col("final_date") >= F.lit(start)))
    )
    # Made distinct first, so that a busy account reaches the join as one row.
    active = in_period(ledger, start, end, inclusive=True).select("account_id_int").distinct()
    return open_accounts.join(active, "account_id_int", "left_anti").select(
        "account_id_int", "account_nbr", "account_type_id_int", "start_date", "final_date"
    )


def idle_accounts_in_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts idle during the latest booking month."""
    wh = Warehouse(spark, tables_dir)
    end = period_end(wh.table("ledger_txn"))
    return idle_accounts_in_period(wh.table("bank_accounts"), wh.table("ledger_txn"), end.replace(day=1), end)


HOT_ACCOUNTS_TOP_K_SQL = """
WITH c AS (SELECT account_id_int, count(*) AS legs FROM ledger_txn GROUP BY account_id_int),
t AS (SELECT count(*) AS n FROM ledger_txn)
SELECT CAST(row_number() OVER (ORDER BY legs DESC, account_id_int) AS INTEGER) AS rank,
       account_id_int, legs, legs / t.n AS share
FROM c, t QUALIFY rank <= 10
"""


def hot_accounts_top_k(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most legs. Each task keeps only its local top k."""
    total = ledger.select(F.count("*")).scalar()
    top = (
        ledger.groupBy("account_id_int")
        .agg(F.count("*").alias("legs"))
        .orderBy(F.col("legs").desc(), F.col("account_id_int").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("legs").desc(), F.col("account_id_int").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "account_id_int",
        "legs",
        (F.col("legs") / total).cast("double").alias("share"),
    )


def hot_accounts_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_accounts_top_k(Warehouse(spark, tables_dir).table("ledger_txn"))


PREVIEW_ROWS_SQL = """
SELECT transaction_id_int, account_id_int, transaction_date, transaction_amount, transaction_sign
FROM ledger_txn ORDER BY transaction_id_int LIMIT 20
"""


def preview_rows(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """A repeatable first page: the first ``n`` rows in a fixed order."""
    return df.orderBy(*order_by).limit(n)


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = Warehouse(spark, tables_dir).table("ledger_txn").select(
        "transaction_id_int", "account_id_int", "transaction_date", "transaction_amount", "transaction_sign"
    )
    return preview_rows(ledger, ["transaction_id_int"])
