"""A copy of the warehouse for load tests that does not show who its customers are."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, signed_amount
from ledgerline.operators.masking import masked_dates, masked_digits, masked_number, masked_word
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

TABLES = ["contractors", "agreements", "bank_accounts", "ledger_txn", "payment_docs"]
#: Ids of customers, agreements, accounts, documents and legs. Ids of types and products stay.
ID_COLUMN = re.compile(r"(payer_|payee_)?(contractor|agreement|account|document|transaction)_id_(int|char)")
NAME_COLUMNS = {"contractors": ["last_name", "first_name", "middle_name"], "bank_accounts": ["name"]}
#: Leading characters of account numbers that stay: they tell the kind of account.
ACCOUNT_PREFIX = 5

CUSTOMER_LOAD_SQL = """
WITH a AS (SELECT contractor_id_int, count(*) AS n FROM agreements GROUP BY ALL),
b AS (SELECT contractor_id_int, count(*) AS n FROM agreements JOIN bank_accounts USING (agreement_id_int) GROUP BY ALL),
l AS (
  SELECT contractor_id_int, count(*) AS n, sum(transaction_amount * transaction_sign) AS net
  FROM agreements JOIN bank_accounts USING (agreement_id_int) JOIN ledger_txn USING (account_id_int) GROUP BY ALL),
p AS (
  SELECT id, count(*) AS n FROM (
    SELECT payer_contractor_id_int AS id FROM payment_docs
    UNION ALL
    SELECT payee_contractor_id_int FROM payment_docs WHERE payee_contractor_id_int IS DISTINCT FROM payer_contractor_id_int)
  GROUP BY id)
SELECT c.contractor_type_id_int, coalesce(a.n, 0) AS agreements, coalesce(b.n, 0) AS accounts, coalesce(l.n, 0) AS legs,
       coalesce(l.net, 0) AS net_amount, coalesce(p.n, 0) AS documents
FROM contractors c LEFT JOIN a USING (contractor_id_int) LEFT JOIN b USING (contractor_id_int)
LEFT JOIN l USING (contractor_id_int) LEFT JOIN p ON p.id = c.contractor_id_int
"""


def masked_table(table: DataFrame, name: str, secret: str) -> DataFrame:
    """``table`` with replaced ids, names, numbers and birth dates; NULL stays NULL.

    Rows are put in the order of their new ids: the old order would show the old ids, which count up.
    """

    def replaced(column: str):
        value = F.col(column)
        if ID_COLUMN.fullmatch(column):
            return masked_number(value, secret) if column.endswith("_int") else masked_digits(value, secret)
        if column in NAME_COLUMNS.get(name, []):
            return masked_word(value, secret)
        if column.endswith("_nbr"):
            return masked_digits(value, secret, ACCOUNT_PREFIX if column == "account_nbr" else 0)
        return value

    if "birth_date" in table.columns:
        table = masked_dates(table, "birth_date", secret)
    key = table.columns[0]
    return table.select(*[replaced(c).alias(c) for c in table.columns]).repartition(key).sortWithinPartitions(key)


def customer_load(tables: dict[str, DataFrame]) -> DataFrame:
    """How much data each customer has: agreements, accounts, legs, their net amount, and the
    payment documents that name the customer as payer, payee or both.

    Legs are summed per account before they meet accounts and agreements.
    """
    owners = tables["agreements"].select("agreement_id_int", "contractor_id_int")
    agreements = owners.groupBy("contractor_id_int").agg(F.count("*").alias("agreements"))
    legs = tables["ledger_txn"].groupBy("account_id_int").agg(F.count("*").alias("legs"), F.sum(signed_amount()).alias("net"))
    accounts = (
        tables["bank_accounts"].select("account_id_int", "agreement_id_int").join(legs, "account_id_int", "left")
        .join(owners, "agreement_id_int")
        .groupBy("contractor_id_int")
        .agg(F.count("*").alias("accounts"), F.sum("legs").alias("legs"), F.sum("net").alias("net"))
    )
    parties = F.array_distinct(F.array("payer_contractor_id_int", "payee_contractor_id_int"))
    documents = tables["payment_docs"].select(F.explode(parties).alias("contractor_id_int")).groupBy("contractor_id_int").agg(F.count("*").alias("documents"))
    joined = tables["contractors"].select("contractor_id_int", "contractor_type_id_int")
    for part in (agreements, accounts, documents):
        joined = joined.join(part, "contractor_id_int", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select(
        "contractor_id_int", "contractor_type_id_int", number("agreements"), number("accounts"), number("legs"),
        F.coalesce("net", F.lit(0)).cast(MONEY).alias("net_amount"), number("documents"),
    )


def masked_warehouse_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the masked copy under a new secret that is not kept, and measure its customers' load."""
    wh, secret = Warehouse(spark, tables_dir), secrets.token_hex(32)
    return customer_load(
        {name: write_parquet(masked_table(wh.table(name), name, secret), wh.output("masked_copy", name), mode="overwrite") for name in TABLES}
    )
