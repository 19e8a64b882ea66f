"""References between the warehouse's tables, which declare no keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import SCHEMAS, Warehouse

#: Child table, child column and parent table; the parent's key is its first column.
REFERENCES = (
    ("ledger_txn", "account_id_int", "bank_accounts"),
    ("ledger_txn", "document_id_int", "payment_docs"),
    ("client_payments", "account_id", "bank_accounts"),
    ("payment_docs", "payer_contractor_id_int", "contractors"),
    ("payment_docs", "payee_contractor_id_int", "contractors"),
    ("agreements", "contractor_id_int", "contractors"),
    ("bank_accounts", "agreement_id_int", "agreements"),
    ("bank_accounts", "account_type_id_int", "account_types"),
    ("contractors", "contractor_type_id_int", "contractor_types"),
    ("retail_purchases", "customer_id", "shoppers"),
    ("retail_purchases", "store_id", "shops"),
)


def _audit_sql(child: str, column: str, parent: str) -> str:
    key = SCHEMAS[parent].names[0]
    lost = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})"
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE {lost}) AS orphan_rows, "
        f"count(DISTINCT {column}) FILTER (WHERE {lost}) AS orphan_keys, (SELECT count(DISTINCT {key}) FROM {parent} "
        f"WHERE {key} NOT IN (SELECT {column} FROM {child} WHERE {column} IS NOT NULL)) AS unused_keys FROM {child}"
    )


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(*reference) for reference in REFERENCES)


def _key(reference: int, df: DataFrame, column: str) -> Column:
    """A key of one reference. Numbers and texts have columns of their own, so neither is converted."""
    text = isinstance(df.schema[column].dataType, T.StringType)
    number, text = (F.lit(None), F.col(column)) if text else (F.col(column), F.lit(None))
    return F.struct(F.lit(reference).alias("reference"), number.cast("long").alias("number"), text.cast("string").alias("text"))


def foreign_key_audit(read: Callable[[str], DataFrame], references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Missing, dangling and unused keys of every reference, also where a table has no rows.

    ``child_rows`` and ``null_rows`` count the child's rows, ``orphan_rows`` and ``orphan_keys`` the
    rows and distinct keys that the parent lacks, and ``unused_keys`` the parent's keys without a
    child. Text must match exactly, and repeated parent rows change nothing.

    Keys of both sides of all references are counted together in one grouping. Each table is read
    once as a child and once as a parent, and a key that most rows share is summed before the
    shuffle, so nothing is joined.
    """
    keys: dict[tuple[str, bool], list[tuple[int, str]]] = {}
    for k, (child, column, parent) in enumerate(references):
        keys.setdefault((child, True), []).append((k, column))
        keys.setdefault((parent, False), []).append((k, read(parent).columns[0]))
    sides = []
    for (table, child), columns in keys.items():
        df = read(table)
        rows = df.select(F.inline(F.array(*[_key(k, df, column) for k, column in columns])))
        sides.append(rows.withColumn("child", F.lit(child)))
    values = reduce(DataFrame.unionAll, sides).groupBy("reference", "number", "text").agg(
        F.count_if("child").alias("rows"), F.bool_or(~F.col("child")).alias("known")
    )
    missing = F.col("number").isNull() & F.col("text").isNull()
    orphan = ~missing & ~F.col("known")
    figures = {
        "child_rows": F.sum("rows"),
        "null_rows": F.sum(F.when(missing, F.col("rows"))),
        "orphan_rows": F.sum(F.when(orphan, F.col("rows"))),
        "orphan_keys": F.count_if(orphan),
        "unused_keys": F.count_if(~missing & (F.col("rows") == 0)),
    }
    found = values.groupBy("reference").agg(*[figure.alias(name) for name, figure in figures.items()])
    named = found.sparkSession.createDataFrame(
        [(k, *reference) for k, reference in enumerate(references)],
        "reference int, child_table string, child_column string, parent_table string",
    )
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in figures]
    return named.join(found, "reference", "left").select("child_table", "child_column", "parent_table", *counts)


def foreign_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All references of the warehouse."""
    return foreign_key_audit(Warehouse(spark, tables_dir).table)
