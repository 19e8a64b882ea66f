"""Transfer jobs: catalog reads, CSV exports and reads, typed inserts, staged copies, batch loads."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.catalog import (
    append_batches,
    ensure_database,
    ensure_typed_table,
    insert_by_position,
    read_catalog_table,
)
from ledgerline.sources.files import export_csv, read_csv
from ledgerline.sources.jdbc import transfer_via_csv
from ledgerline.sources.tables import CLIENT_PAYMENTS, Warehouse

PAYMENT_COLUMNS_DDL = (
    "transaction_id BIGINT, account_id BIGINT, amount DECIMAL(18,2), transaction_date DATE, transaction_type STRING"
)


def _fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


CATALOG_TABLE_READ_SQL = "SELECT * FROM bank_accounts"


def catalog_table_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    database = wh.register("bank_accounts")
    before = spark.catalog.currentDatabase()
    result = read_catalog_table(spark, f"{database}.bank_accounts")
    if spark.catalog.currentDatabase() != before:
        raise RuntimeError("reading a qualified table changed the current database")
    return result


CSV_EXPORT_SQL = "SELECT * FROM client_payments"
CSV_TYPED_READ_SQL = CSV_EXPORT_SQL


def csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the payment feed as ';'-separated text and return the export read back."""
    wh = Warehouse(spark, tables_dir)
    path = wh.output("csv_export")
    export_csv(wh.table("client_payments"), path, mode="overwrite")
    return read_csv(spark, path, CLIENT_PAYMENTS)


def csv_typed_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read an export of the payment feed with the feed's own schema."""
    wh = Warehouse(spark, tables_dir)
    path = wh.output("csv_typed_read", "export")
    export_csv(wh.table("client_payments"), path, mode="overwrite")
    return read_csv(spark, path, CLIENT_PAYMENTS)


TYPED_INSERT_BY_POSITION_SQL = CSV_EXPORT_SQL


def typed_insert_by_position(
    spark: SparkSession, database: str, table: str, columns_ddl: str, source: DataFrame, location: str | None = None
) -> DataFrame:
    """Create database and typed table if absent, append ``source`` by position, return the table."""
    ensure_database(spark, database, location)
    qualified = f"{database}.{table}"
    ensure_typed_table(spark, qualified, columns_ddl)
    insert_by_position(source, qualified)
    return spark.table(qualified)


def typed_insert_by_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    database = f"{wh.database}_typed"
    source = wh.table("client_payments").select(
        "transaction_id", "account_id", "amount", "transaction_date", "transaction_type"
    )
    return typed_insert_by_position(
        spark, database, _fresh("payments"), PAYMENT_COLUMNS_DDL, source, wh.output("catalog", f"{database}.db")
    )


TABLE_TRANSFER_CSV_SQL = "SELECT count(*) AS rows_loaded FROM client_payments"


def table_transfer_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the payment feed from the warehouse database to a target database via a CSV stage."""
    wh = Warehouse(spark, tables_dir)
    source_db = wh.register("client_payments")
    target_db = f"{wh.database}_target"
    ensure_database(spark, target_db, wh.output("catalog", f"{target_db}.db"))
    target = f"{target_db}.client_payments"
    ensure_typed_table(spark, target, PAYMENT_COLUMNS_DDL)
    return transfer_via_csv(
        spark.table(f"{source_db}.client_payments"),
        wh.output("transfer_stage"),
        lambda staged: staged.write.mode("append").saveAsTable(target),
        stage_mode="overwrite",
    )


APPEND_BATCHES_SQL = """
SELECT transaction_id_int, account_id_int, document_id_int, transaction_date, transaction_amount, transaction_sign
FROM ledger_txn
"""


def append_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the ledger year by year (one batch per booking year) into one new table."""
    wh = Warehouse(spark, tables_dir)
    database = wh.register()
    ledger = wh.table("ledger_txn").select(
        "transaction_id_int",
        "account_id_int",
        "document_id_int",
        "transaction_date",
        "transaction_amount",
        "transaction_sign",
    )
    booked = F.col("transaction_date")
    first, last = ledger.agg(F.min(booked), F.max(booked)).first()
    years = range(first.year, last.year + 1) if first else []
    # Date bounds reach the Parquet reader, so a batch skips the row groups of other years.
    batches = [ledger.where(booked.between(_dt.date(y, 1, 1), _dt.date(y, 12, 31))) for y in years]
    batches.append(ledger.where(booked.isNull()))
    name = _fresh("ledger_batches")
    return append_batches(batches, f"{database}.{name}", wh.output("append_batches", name))
