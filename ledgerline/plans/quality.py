"""Quality jobs over the payment feed and the customer table.

``SUITE_CONFIG`` and ``CHECKS_CONFIG`` are the default configurations of the
measuring suite and of the pass-or-fail checks; the suite config spells its first
table in one vocabulary and its second in the other, as both occur in practice.
Report and verdict rows are appended to history tables in the warehouse database.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import (
    append_report,
    reasons,
    repeated_key,
    run_checks,
    run_suite,
    table_gate,
)
from ledgerline.operators.suggestions import suggest_checks
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import SCHEMAS, Warehouse

RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)
AS_OF = _dt.date(2025, 1, 1)
AMOUNT_LIMIT = 10_000_000

SUITE_CONFIG = {
    "tables": [
        {
            "tableName": "client_payments",
            "rules": [
                {"ruleType": "not_null", "column": "amount"},
                {"ruleType": "uniqueness", "column": "transaction_id"},
                {"ruleType": "cardinality", "column": "transaction_type"},
                {"ruleType": "min_max", "column": "amount"},
                {"ruleType": "min_max", "column": "transaction_date"},
                {"ruleType": "custom_expr", "expression": "amount >= 0"},
                {"ruleType": "empty_check"},
                {"ruleType": "not_null"},
            ],
        },
        {
            "table_name": "contractors",
            "checks": [
                {"type": "not_null", "column": "birth_date"},
                {"type": "uniqueness", "column": "contractor_id_int"},
                {"type": "cardinality", "column": "contractor_type_id_int"},
                {"type": "min_max", "column": "birth_date"},
                {"type": "custom_expr", "rule": "length(first_name) > 1"},
                {"type": "freshness", "column": "birth_date"},
            ],
        },
    ]
}

#: What the payment feed and the customer table must hold before other jobs use them.
CHECKS_CONFIG = {
    "tables": [
        {
            "table_name": "contractors",
            "checks": [
                {"type": "unique_check", "enabled": True, "columns": ["contractor_id_int"]},
                {"type": "null_check", "enabled": True, "columns": ["contractor_type_id_int", "last_name"]},
                {"type": "cardinality_check", "enabled": True, "column": "contractor_type_id_int", "min": 2, "max": 13},
                {"type": "custom_rule", "enabled": True, "rule": "birth_date <= current_date()"},
                {"type": "custom_rule", "enabled": True, "rule": "first_name IS NULL OR last_name IS NOT NULL"},
            ],
        },
        {
            "table_name": "client_payments",
            "checks": [
                {"type": "min_max_check", "enabled": True, "column": "amount", "min": 0, "max": AMOUNT_LIMIT},
                {"type": "custom_rule", "enabled": True, "rule": "transaction_date <= current_date()"},
                {"type": "unique_check", "enabled": True, "columns": ["transaction_id", "transaction_type"]},
                {"type": "null_check", "enabled": True, "columns": ["account_id", "transaction_type"]},
                {"type": "cardinality_check", "enabled": False, "column": "transaction_type", "min": 2, "max": 2},
                {"type": "empty_check", "enabled": True},
            ],
        },
    ]
}


def _stamp() -> str:
    return RUN_TIME.strftime("%Y-%m-%d %H:%M:%S")


def _distinct_null_sql(c: str) -> str:
    return f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS VARCHAR)"


def _minmax_sql(c: str) -> str:
    return (
        f"'min=' || coalesce(CAST(min({c}) AS VARCHAR), 'null') || ', max=' || "
        f"coalesce(CAST(max({c}) AS VARCHAR), 'null')"
    )


DQ_SUITE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{r}' AS rule_type, {c} AS \"column\", {res} AS result, '{_stamp()}' AS timestamp "
    + (f"FROM {t}" if r != "unknown" else "FROM (SELECT 1) AS one")
    for t, r, c, res in [
        ("client_payments", "not_null", "'amount'", "CAST(count(*) FILTER (WHERE amount IS NULL) AS VARCHAR) || ' nulls'"),
        (
            "client_payments",
            "uniqueness",
            "'transaction_id'",
            _distinct_null_sql("transaction_id") + " || ' / ' || CAST(count(*) AS VARCHAR) || ' unique'",
        ),
        ("client_payments", "cardinality", "'transaction_type'", _distinct_null_sql("transaction_type") + " || ' distinct'"),
        ("client_payments", "min_max", "'amount'", _minmax_sql("amount")),
        ("client_payments", "min_max", "'transaction_date'", _minmax_sql("transaction_date")),
        (
            "client_payments",
            "custom_expr",
            "'amount >= 0'",
            "CAST(count(*) FILTER (WHERE NOT (amount >= 0)) AS VARCHAR) || ' violations'",
        ),
        ("client_payments", "empty_check", "'*'", "CAST(count(*) AS VARCHAR) || ' rows'"),
        ("client_payments", "unknown", "CAST(NULL AS VARCHAR)", "'not executed'"),
        ("contractors", "not_null", "'birth_date'", "CAST(count(*) FILTER (WHERE birth_date IS NULL) AS VARCHAR) || ' nulls'"),
        (
            "contractors",
            "uniqueness",
            "'contractor_id_int'",
            _distinct_null_sql("contractor_id_int") + " || ' / ' || CAST(count(*) AS VARCHAR) || ' unique'",
        ),
        (
            "contractors",
            "cardinality",
            "'contractor_type_id_int'",
            _distinct_null_sql("contractor_type_id_int") + " || ' distinct'",
        ),
        ("contractors", "min_max", "'birth_date'", _minmax_sql("birth_date")),
        (
            "contractors",
            "custom_expr",
            "'length(first_name) > 1'",
            "CAST(count(*) FILTER (WHERE NOT (length(first_name) > 1)) AS VARCHAR) || ' violations'",
        ),
        ("contractors", "unknown", "'birth_date'", "'not executed'"),
    ]
)


def dq_suite_report(
    wh: Warehouse, config: Mapping = SUITE_CONFIG, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Measuring rules over catalog tables; the rows are appended to the report history.

    The report is written once to the job's folder and both the history append and the
    returned rows read that copy, so the tables are measured once per run. Rows are
    stamped with ``run_time``, by default the current time.
    """
    run_time = run_time or _dt.datetime.now()
    report = write_parquet(run_suite(config, wh.catalog_table, run_time), wh.output("dq_suite_report"), "overwrite")
    database = wh.register()
    append_report(report, f"{database}.dq_report_history", wh.history("dq_report_history"))
    return report


def dq_suite_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_suite_report(Warehouse(spark, tables_dir), run_time=RUN_TIME)


def _check_sql(table: str, check: str, column: str, observed: str, passed: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", '{check}' AS check_type, '{column}' AS \"column\", "
        f"CAST({observed} AS BIGINT) AS observed, {passed} AS passed FROM {table}"
    )


_NN = "count(*) FILTER (WHERE {c} IS NULL)"
_DISTINCT_TYPES = "count(DISTINCT contractor_type_id_int) + coalesce(max((contractor_type_id_int IS NULL)::INT), 0)"
_DISTINCT_IDS = "count(DISTINCT contractor_id_int) + coalesce(max((contractor_id_int IS NULL)::INT), 0)"
_DISTINCT_PAYMENTS = "count(DISTINCT (transaction_id, transaction_type))"
_OUT_OF_BOUNDS = f"count(*) FILTER (WHERE amount < 0 OR amount > {AMOUNT_LIMIT})"
_BORN_LATER = f"count(*) FILTER (WHERE birth_date > DATE '{AS_OF.isoformat()}')"
_PAID_LATER = f"count(*) FILTER (WHERE transaction_date > DATE '{AS_OF.isoformat()}')"
_NAMELESS = "count(*) FILTER (WHERE first_name IS NOT NULL AND last_name IS NULL)"
DQ_CONFIG_CHECKS_SQL = "\nUNION ALL\n".join(
    [
        _check_sql("contractors", "unique_check", "contractor_id_int", _DISTINCT_IDS, f"{_DISTINCT_IDS} = count(*)"),
        *[_check_sql("contractors", "null_check", c, _NN.format(c=c), _NN.format(c=c) + " = 0") for c in ("contractor_type_id_int", "last_name")],
        _check_sql("contractors", "cardinality_check", "contractor_type_id_int", _DISTINCT_TYPES, f"{_DISTINCT_TYPES} BETWEEN 2 AND 13"),
        _check_sql("contractors", "custom_rule", "birth_date <= current_date()", _BORN_LATER, f"{_BORN_LATER} = 0"),
        _check_sql("contractors", "custom_rule", "first_name IS NULL OR last_name IS NOT NULL", _NAMELESS, f"{_NAMELESS} = 0"),
        _check_sql("client_payments", "min_max_check", "amount", _OUT_OF_BOUNDS, f"{_OUT_OF_BOUNDS} = 0"),
        _check_sql("client_payments", "custom_rule", "transaction_date <= current_date()", _PAID_LATER, f"{_PAID_LATER} = 0"),
        _check_sql("client_payments", "unique_check", "transaction_id,transaction_type", _DISTINCT_PAYMENTS, f"{_DISTINCT_PAYMENTS} = count(*)"),
        *[_check_sql("client_payments", "null_check", c, _NN.format(c=c), _NN.format(c=c) + " = 0") for c in ("account_id", "transaction_type")],
        _check_sql("client_payments", "empty_check", "*", "count(*)", "count(*) > 0"),
    ]
)


def dq_config_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return run_checks(CHECKS_CONFIG, wh.catalog_table, AS_OF)


def dq_config_suggestions(wh: Warehouse, output_path: str, mode: str = "errorifexists") -> DataFrame:
    """Propose checks that all tables pass today and write them to ``output_path``.

    The file is one JSON document that ``run_checks`` accepts once it is parsed. The rows returned
    list its checks: ``table``, ``check_type``, ``column``, ``min`` and ``max``.
    """
    config = suggest_checks(wh.table, list(SCHEMAS))
    document = wh.spark.createDataFrame([(json.dumps(config, indent=1),)], "value string")
    document.coalesce(1).write.mode(mode).text(output_path)
    rows = [
        (table["table_name"], c["type"], c.get("column", "*"), *[None if c.get(b) is None else str(c[b]) for b in ("min", "max")])
        for table in config["tables"]
        for c in table["checks"]
    ]
    return wh.spark.createDataFrame(rows, "table string, check_type string, column string, min string, max string")


def dq_config_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality config of the whole warehouse, as it could be checked from now on."""
    wh = Warehouse(spark, tables_dir)
    return dq_config_suggestions(wh, wh.output("dq_config_suggestions"), mode="overwrite")


DQ_TABLE_GATE_SQL = f"""
WITH c AS ({DQ_CONFIG_CHECKS_SQL})
SELECT "table", bool_and(passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed_checks
FROM c GROUP BY "table"
"""


def dq_table_gate(wh: Warehouse, config: Mapping = CHECKS_CONFIG, fail_fast: bool = False) -> DataFrame:
    """Verdict per table, measured once: the history and the result read the written rows."""
    measured = table_gate(wh.spark, config, wh.catalog_table, AS_OF, fail_fast)
    verdicts = write_parquet(measured, wh.output("dq_table_gate"), "overwrite")
    database = wh.register()
    append_report(verdicts, f"{database}.dq_gate_history", wh.history("dq_gate_history"))
    return verdicts


def dq_table_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_table_gate(Warehouse(spark, tables_dir))


# ----------------------------------------------------------------- quarantine

PAYMENT_REASONS = [
    "amount_out_of_range",
    "bad_transaction_type",
    "null_account_id",
    "null_amount",
    "null_transaction_date",
    "null_transaction_id",
    "repeated_transaction_id",
]

PAYMENTS_QUARANTINE_SQL = f"""
WITH k AS (SELECT transaction_id, count(*) AS n FROM client_payments GROUP BY transaction_id),
r AS (
  SELECT p.*, list_sort(list_filter([
      CASE WHEN p.transaction_id IS NULL THEN 'null_transaction_id' END,
      CASE WHEN p.account_id IS NULL THEN 'null_account_id' END,
      CASE WHEN p.amount IS NULL THEN 'null_amount' END,
      CASE WHEN p.transaction_date IS NULL THEN 'null_transaction_date' END,
      CASE WHEN p.amount < 0 OR p.amount > {AMOUNT_LIMIT} THEN 'amount_out_of_range' END,
      CASE WHEN p.transaction_type IS NULL OR p.transaction_type NOT IN ('DEBIT', 'CREDIT') THEN 'bad_transaction_type' END,
      CASE WHEN k.n > 1 THEN 'repeated_transaction_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM client_payments p LEFT JOIN k ON k.transaction_id IS NOT DISTINCT FROM p.transaction_id)
SELECT transaction_id, account_id, amount, transaction_date, transaction_type, reasons FROM r WHERE len(reasons) > 0
"""


def payment_reasons(payments: DataFrame) -> DataFrame:
    """The payment feed with ``reasons``: the sorted list of broken feed rules (empty if clean)."""
    marked = repeated_key(payments, "transaction_id")
    amount, kind = F.col("amount"), F.col("transaction_type")
    return marked.select(
        *payments.columns,
        reasons(
            [
                ("null_transaction_id", F.col("transaction_id").isNull()),
                ("null_account_id", F.col("account_id").isNull()),
                ("null_amount", amount.isNull()),
                ("null_transaction_date", F.col("transaction_date").isNull()),
                ("amount_out_of_range", (amount < 0) | (amount > AMOUNT_LIMIT)),
                ("bad_transaction_type", kind.isNull() | ~kind.isin("DEBIT", "CREDIT")),
                ("repeated_transaction_id", F.col("_repeated")),
            ]
        ).alias("reasons"),
    )


def payments_quarantine(
    payments: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Split the feed into clean and quarantined rows, write both outputs, return the quarantine.

    ``mode="overwrite"`` replaces earlier outputs; by default existing paths are an error.

    The marked feed is written once as the quarantine's source of truth is its reasons:
    both outputs are filtered from the same written rows, so they partition the input.
    """
    marked = payment_reasons(payments)
    staged = write_parquet(marked, quarantine_path + "_staged", mode)
    write_parquet(staged.where(F.size("reasons") == 0).drop("reasons"), clean_path, mode)
    return write_parquet(staged.where(F.size("reasons") > 0), quarantine_path, mode)


def payments_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return payments_quarantine(
        wh.table("client_payments"),
        wh.output("payments_quarantine", "clean"),
        wh.output("payments_quarantine", "quarantine"),
        mode="overwrite",
    )


CONTRACTOR_PROFILE_VIOLATIONS_SQL = f"""
WITH k AS (SELECT contractor_id_int, count(*) AS n FROM contractors GROUP BY contractor_id_int),
r AS (
  SELECT c.contractor_id_int, list_sort(list_filter([
      CASE WHEN c.first_name IS NULL THEN 'null_first_name' END,
      CASE WHEN c.last_name IS NULL THEN 'null_last_name' END,
      CASE WHEN c.birth_date IS NULL THEN 'null_birth_date' END,
      CASE WHEN k.n > 1 THEN 'repeated_id' END,
      CASE WHEN c.birth_date >= DATE '{AS_OF.isoformat()}' THEN 'birth_not_before_as_of' END,
      CASE WHEN length(c.first_name) < 2 THEN 'short_first_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM contractors c JOIN k ON k.contractor_id_int = c.contractor_id_int)
SELECT contractor_id_int, reasons FROM r WHERE len(reasons) > 0
"""


def contractor_profile_violations(contractors: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customer rows breaking a profile rule, with the sorted list of broken rules."""
    marked = repeated_key(contractors, "contractor_id_int")
    first = F.col("first_name")
    out = marked.select(
        "contractor_id_int",
        reasons(
            [
                ("null_first_name", first.isNull()),
                ("null_last_name", F.col("last_name").isNull()),
                ("null_birth_date", F.col("birth_date").isNull()),
                ("repeated_id", F.col("_repeated")),
                ("birth_not_before_as_of", F.col("birth_date") >= F.lit(as_of)),
                ("short_first_name", F.length(first) < 2),
            ]
        ).alias("reasons"),
    )
    return out.where(F.size("reasons") > 0)


def contractor_profile_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contractor_profile_violations(Warehouse(spark, tables_dir).table("contractors"))
