"""Drill-down jobs over the payment feed and number totals over the purchase feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.drill import DrillStep, column_totals, drill_chain, drill_step, filter_values, period_totals
from ledgerline.sources.tables import Warehouse

HOUSE_ACCOUNT = "300000000000"
CHAIN = [
    DrillStep("transaction_type", ("DEBIT", "CREDIT"), "include"),
    DrillStep("account_id", (HOUSE_ACCOUNT,), "exclude"),
]
MEASURES = ["amount", "fee"]

DRILL_STEP_SQL = """
SELECT DISTINCT transaction_id, account_id, amount, transaction_date
FROM client_payments WHERE transaction_type = 'DEBIT'
"""


def drill_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = Warehouse(spark, tables_dir).table("client_payments")
    return drill_step(payments, "transaction_type", ["DEBIT"], "include")


DRILL_INCLUDE_VALUE_SQL = f"SELECT * FROM client_payments WHERE account_id = {HOUSE_ACCOUNT}"


def drill_include_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = Warehouse(spark, tables_dir).table("client_payments")
    return filter_values(payments, "account_id", HOUSE_ACCOUNT, "include")


DRILL_EXCLUDE_LIST_SQL = """
SELECT * FROM client_payments
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('DEBIT', 'CREDIT')
"""


def drill_exclude_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = Warehouse(spark, tables_dir).table("client_payments")
    return filter_values(payments, "transaction_type", ["DEBIT", "CREDIT"], "exclude")


_DRILLED = f"""
SELECT DISTINCT transaction_id, amount, transaction_date FROM client_payments
WHERE transaction_type IN ('DEBIT', 'CREDIT') AND account_id IS NOT NULL AND account_id <> {HOUSE_ACCOUNT}
"""

DRILL_DOWN_YEARLY_TOTALS_SQL = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, coalesce(sum(CAST(amount AS DOUBLE)), 0.0) AS amount
FROM ({_DRILLED}) WHERE transaction_date IS NOT NULL GROUP BY 1
"""

DRILL_DOWN_QUARTERLY_TOTALS_SQL = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       coalesce(sum(CAST(amount AS DOUBLE)), 0.0) AS amount
FROM ({_DRILLED}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""


def drill_down_yearly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = Warehouse(spark, tables_dir).table("client_payments")
    return period_totals(drill_chain(payments, CHAIN), "transaction_date", MEASURES)


def drill_down_quarterly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = Warehouse(spark, tables_dir).table("client_payments")
    return period_totals(drill_chain(payments, CHAIN), "transaction_date", MEASURES, quarterly=True)


COLUMN_TOTALS_SQL = """
SELECT coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS amount,
       coalesce(sum(TRY_CAST(trim(date) AS DOUBLE)), 0.0) AS date
FROM retail_purchases
"""


def column_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = Warehouse(spark, tables_dir).table("retail_purchases")
    return column_totals(purchases, ["amount", "date", "bonus"])
