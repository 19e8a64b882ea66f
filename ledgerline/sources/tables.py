"""Declared schemas of the warehouse tables and a loader that reads them by name.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with the
declared schema (instead of letting Spark infer it from file footers) keeps the
column types stable across files and skips the footer-sampling pass on large inputs.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(25,6)": T.DecimalType(25, 6),
    "DECIMAL(38,10)": T.DecimalType(38, 10),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` pairs; all columns nullable."""
    fields = []
    for pair in columns.split(", "):
        name, type_name = pair.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


LEDGER_TXN = _schema(
    "transaction_id_int BIGINT, transaction_id_char STRING, account_id_int BIGINT, "
    "account_id_char STRING, document_id_int BIGINT, document_id_char STRING, "
    "transaction_type_id_int BIGINT, transaction_type_id_char STRING, transaction_date DATE, "
    "transaction_amount DECIMAL(25,6), transaction_sign INT, transaction_month STRING, "
    "loaded_at TIMESTAMP"
)
PAYMENT_DOCS = _schema(
    "document_id_int BIGINT, document_id_char STRING, payer_contractor_id_int BIGINT, "
    "payer_contractor_id_char STRING, payee_contractor_id_int BIGINT, "
    "payee_contractor_id_char STRING, document_nbr STRING, document_date DATE, "
    "document_type_id_int BIGINT, document_type_id_char STRING, document_month STRING"
)
BANK_ACCOUNTS = _schema(
    "account_id_int BIGINT, account_id_char STRING, agreement_id_int BIGINT, "
    "agreement_id_char STRING, start_date DATE, final_date DATE, account_nbr STRING, "
    "name STRING, account_type_id_int BIGINT, account_type_id_char STRING"
)
AGREEMENTS = _schema(
    "agreement_id_int BIGINT, agreement_id_char STRING, contractor_id_int BIGINT, "
    "contractor_id_char STRING, agreement_nbr STRING, start_date DATE, value_date DATE, "
    "planned_final_date DATE, fact_final_date DATE, amount DECIMAL(38,10), "
    "agreement_type_id_int BIGINT, agreement_type_id_char STRING, product_id_int BIGINT, "
    "product_id_char STRING"
)
CONTRACTORS = _schema(
    "contractor_id_int BIGINT, contractor_id_char STRING, last_name STRING, first_name STRING, "
    "middle_name STRING, birth_date DATE, contractor_type_id_int BIGINT, "
    "contractor_type_id_char STRING"
)
ACCOUNT_TYPES = _schema("account_type_id_int BIGINT, account_type_id_char STRING, name STRING")
CONTRACTOR_TYPES = _schema(
    "contractor_type_id_int BIGINT, contractor_type_id_char STRING, name STRING"
)
RETAIL_PURCHASES = _schema(
    "transaction_id BIGINT, customer_id STRING, store_id STRING, amount DOUBLE, date STRING"
)
SHOPPERS = _schema("customer_id STRING, segment STRING, city STRING")
SHOPS = _schema("store_id STRING, city STRING")
CLIENT_PAYMENTS = _schema(
    "transaction_id BIGINT, account_id BIGINT, amount DECIMAL(18,2), transaction_date DATE, "
    "transaction_type STRING"
)

SCHEMAS: dict[str, T.StructType] = {
    "ledger_txn": LEDGER_TXN,
    "payment_docs": PAYMENT_DOCS,
    "bank_accounts": BANK_ACCOUNTS,
    "agreements": AGREEMENTS,
    "contractors": CONTRACTORS,
    "account_types": ACCOUNT_TYPES,
    "contractor_types": CONTRACTOR_TYPES,
    "retail_purchases": RETAIL_PURCHASES,
    "shoppers": SHOPPERS,
    "shops": SHOPS,
    "client_payments": CLIENT_PAYMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read warehouse table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    On a cluster this setting names storage every executor can reach, so outputs and
    lineage cuts written under it survive the loss of any single machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            base = checkpoint.rsplit("/", 1)[0]
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared output folder")
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Output folder of one job inside this Spark application's share of the work root."""
    app = re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)
    return "/".join([work_root(spark), "ledgerline", app, *parts])


class Warehouse:
    """The warehouse tables of one folder, readable by path or through the catalog.

    ``catalog_table`` registers the Parquet files as external tables in a database
    whose name is derived from the folder, so that jobs that must resolve tables by
    catalog name can do so without changing the session's current database.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        digest = hashlib.sha1(self.tables_dir.encode()).hexdigest()[:10]
        self.database = f"warehouse_{digest}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def output(self, *parts: str) -> str:
        return job_dir(self.spark, *parts)

    def history(self, name: str) -> str:
        """Folder of a history table: the same for every application that uses these tables."""
        return "/".join([work_root(self.spark), "ledgerline", "history", self.database, name])

    def register(self, *names: str) -> str:
        """Register ``names`` as external catalog tables; returns the database name."""
        spark = self.spark
        location = job_dir(spark, "catalog", f"{self.database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")
        for name in names:
            qualified = f"{self.database}.{name}"
            if not spark.catalog.tableExists(qualified):
                spark.catalog.createTable(
                    qualified,
                    path=table_path(self.tables_dir, name),
                    source="parquet",
                    schema=SCHEMAS.get(name),
                )
        return self.database

    def catalog_table(self, name: str) -> DataFrame:
        self.register(name)
        return self.spark.table(f"{self.database}.{name}")

    def count(self, name: str) -> int:
        return self.table(name).count()
