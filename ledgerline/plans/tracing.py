"""Following money through payment documents, from customer to customer.

All documents that a customer sends on one day are reached together or not at all, because
only the customer and the day decide. The search therefore keeps one thing: on which days
money from the start came to which customer, and after how few steps. That is at most one
entry per customer and calendar day, however many documents there are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import Warehouse, job_dir

HOLD_DAYS = 30
BANK_TYPE = "BANK"


def customer_documents(documents: DataFrame, contractors: DataFrame, contractor_types: DataFrame) -> DataFrame:
    """Documents in which no bank takes part. An unknown payer, payee or type is not a bank."""
    bank_types = contractor_types.where(F.col("name") == BANK_TYPE).select("contractor_type_id_int")
    banks = contractors.join(bank_types, "contractor_type_id_int", "left_semi").select(F.col("contractor_id_int").alias("_bank"))
    for side in ("payer_contractor_id_int", "payee_contractor_id_int"):
        documents = documents.join(banks, F.col(side) == F.col("_bank"), "left_anti")
    return documents


def _held(arrivals: Column, hold_days: int) -> Column:
    """The ``arrivals`` that can be passed on at ``document_date``."""
    day = F.col("document_date")
    return F.filter(arrivals, lambda a: a["day"].between(F.date_sub(day, hold_days), day))


def _by_payer(arrivals: DataFrame) -> DataFrame:
    """One row per customer with its days of arrival and the fewest steps until each."""
    days = arrivals.where("customer IS NOT NULL").groupBy("customer", "day").agg(F.min("hops").alias("hops"))
    return days.groupBy(F.col("customer").alias("payer_contractor_id_int")).agg(F.collect_list(F.struct("day", "hops")).alias("arrivals"))


def trace_payments(documents: DataFrame, hold_days: int = HOLD_DAYS) -> DataFrame:
    """Documents without a payer, and all those that their money may have passed through.

    A customer passes money on with every document dated from the day it came to ``hold_days``
    days later. ``hops`` is the fewest steps from any document without a payer. Chains may have
    any length. A document without a payee ends its chain, and so does money that comes back to
    where it was before on the same days.

    Each round goes on only from documents that the round before reached first. Rounds are
    written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "tracing", uuid.uuid4().hex)
    columns = ["payer_contractor_id_int", "document_date", "payee_contractor_id_int"]
    documents.select(*columns).distinct().write.parquet(f"{folder}/payments")
    payments = spark.read.parquet(f"{folder}/payments")
    arrival = [F.col("payee_contractor_id_int").alias("customer"), F.col("document_date").alias("day")]
    reached = payments.where("payer_contractor_id_int IS NULL").select(*arrival)
    passed_on = payments.where("payer_contractor_id_int IS NOT NULL AND payee_contractor_id_int IS NOT NULL")
    hops = 0
    while True:
        reached.distinct().write.parquet(f"{folder}/arrivals/hops={hops}")
        arrivals = spark.read.schema("customer long, day date, hops int").parquet(f"{folder}/arrivals")
        if arrivals.where(F.col("hops") == hops).isEmpty():
            break
        # First reached now: through the latest arrivals, and not through an earlier one.
        latest = arrivals.where((F.col("hops") == hops) & F.col("customer").isNotNull()).select("customer").distinct()
        known = _by_payer(arrivals.join(latest, "customer", "left_semi"))
        fewest = F.array_min(F.transform(_held(F.col("arrivals"), hold_days), lambda a: a["hops"]))
        reached = passed_on.join(known, "payer_contractor_id_int").where(fewest == hops).select(*arrival)
        hops += 1
    found = documents.join(_by_payer(arrivals), "payer_contractor_id_int", "left")
    fewest = F.array_min(F.transform(_held(F.col("arrivals"), hold_days), lambda a: a["hops"]))
    steps = F.when(F.col("payer_contractor_id_int").isNull(), 0).otherwise(fewest + 1).cast("int")
    return found.withColumn("hops", steps).where("hops IS NOT NULL").select(*documents.columns, "hops")


def unidentified_money_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment documents that money without a known payer may have passed through."""
    wh = Warehouse(spark, tables_dir)
    documents = wh.table("payment_docs").select(
        "document_id_int", "payer_contractor_id_int", "payee_contractor_id_int", "document_date"
    )
    return trace_payments(customer_documents(documents, wh.table("contractors"), wh.table("contractor_types")))
