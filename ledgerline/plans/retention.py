"""Which retail customers stay: cohorts by first purchase, and the chance that one is lost.

A guest card can hold a large part of all purchases. Both jobs therefore reduce purchases to
distinct days or months per customer before anything is gathered by customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_date
from ledgerline.plans.retail import CHURN_CUTOFF
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

HORIZON_DAYS = 365
#: Steps per doubling in which recency and rate are measured.
STEPS = 8
#: Days added to a customer's time with the shop, so that a new one does not seem to buy daily.
FIRST_MONTH = 30


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Distinct ``customer_id`` and ``day`` of purchases with a customer and a valid date."""
    dated = purchases.select("customer_id", F.try_to_date("date", "yyyy-MM-dd").alias("day"))
    return dated.where("customer_id IS NOT NULL AND day IS NOT NULL").distinct()


# ----------------------------------------------------------------- chance of losing a customer


def _habits(until: _dt.date) -> Column:
    """How long ago a customer last bought and how often before, as seen on ``until``.

    Both are whole numbers of logarithmic steps, so that few combinations exist. NULL for
    customers without an earlier purchase.
    """
    day = F.when(F.col("day") < F.lit(until), F.col("day"))
    recency = F.datediff(F.lit(until), F.max(day))
    rate = F.count(day) / (F.datediff(F.lit(until), F.min(day)) + FIRST_MONTH)
    steps = [F.round(STEPS * F.log2(x)).cast("int") for x in (recency, rate)]
    return F.when(F.max(day).isNotNull(), F.struct(steps[0].alias("recency"), steps[1].alias("rate")))


def _classifier() -> Pipeline:
    """Logistic regression on recency, rate, and the purchases missed since the last one."""
    parts = VectorAssembler(inputCols=["recency", "rate", "missed"], outputCol="features")
    return Pipeline(stages=[parts, LogisticRegression(labelCol="left", weightCol="customers", regParam=1e-4)])


def _with_missed(habits: DataFrame) -> DataFrame:
    return habits.withColumn("missed", F.pow(F.lit(2.0), (F.col("recency") + F.col("rate")) / STEPS))


def churn_probability(
    purchases: DataFrame, stage_path: str, cutoff: str | _dt.date = CHURN_CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Chance that a customer buys nothing in the ``horizon_days`` days from ``cutoff`` on.

    The model looks at the customers as they were one horizon before ``cutoff`` and learns from
    who bought nothing since. It is then applied to the customers as they are at ``cutoff``;
    later purchases are never read. Customers without any purchase before ``cutoff`` are left
    out. If the purchases begin later than one horizon before it, there is nothing to learn from
    and every chance is 0.5.

    Learning takes one aggregate: customers are counted by recency and rate, which makes a few
    thousand rows for any number of customers. Per-customer figures are kept at ``stage_path``.
    """
    cutoff = as_date(cutoff)
    learning = cutoff - _dt.timedelta(horizon_days)
    customers = purchase_days(purchases).where(F.col("day") < F.lit(cutoff)).groupBy("customer_id").agg(
        _habits(cutoff).alias("now"),
        _habits(learning).alias("then"),
        (F.max("day") < F.lit(learning)).cast("double").alias("left"),
    )
    customers = write_parquet(customers, stage_path, "overwrite")
    seen = customers.where("then IS NOT NULL").groupBy("then.recency", "then.rate")
    counts = seen.agg(F.sum("left").alias("lost"), F.sum(1 - F.col("left")).alias("kept"))
    # Both outcomes get one more customer in all, so that neither seems impossible.
    share = 1 / F.count("*").over(Window.partitionBy())
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("left"), (F.col("lost") + share).alias("customers")),
        F.struct(F.lit(0.0).alias("left"), (F.col("kept") + share).alias("customers")),
    )
    # One ordered partition: sums of the same numbers in the same order give the same model.
    table = counts.withColumn("outcomes", outcomes).select("recency", "rate", F.inline("outcomes"))
    table = _with_missed(table).coalesce(1).sortWithinPartitions("recency", "rate", "left").persist()
    try:
        if table.isEmpty():
            return customers.select("customer_id", F.lit(0.5).alias("churn_probability"))
        model = _classifier().fit(table)
    finally:
        table.unpersist()
    scored = model.transform(_with_missed(customers.select("customer_id", "now.*")))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's chance of not buying for a year."""
    wh = Warehouse(spark, tables_dir)
    result = churn_probability(wh.table("retail_purchases"), wh.output("churn_probability", "customers"))
    return write_parquet(result, wh.output("churn_probability", "result"), mode="overwrite")


# ----------------------------------------------------------------- cohorts

RETENTION_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, date_trunc('month', TRY_CAST(date AS DATE))::DATE AS month
           FROM retail_purchases WHERE customer_id IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM p GROUP BY customer_id),
c AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
g AS (SELECT cohort, customers, unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM p)))) AS since FROM c),
a AS (SELECT f.cohort, datediff('month', f.cohort, p.month) AS since, count(*) AS active
      FROM p JOIN f USING (customer_id) GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.since::INTEGER AS months_since, g.customers,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / g.customers AS retention
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.since = g.since
"""


def retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Share of customers who buy again, by month of the first purchase and months since then.

    Every cohort has a row for each month up to the latest purchase, also where nobody bought.
    A customer's months are gathered in one row, which is bounded by the calendar; all that
    follows works on counts per pair of months.
    """
    month = F.year("day") * 12 + F.month("day") - 1
    bought = purchase_days(purchases).select("customer_id", month.alias("month"))
    customers = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").count()
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month") - F.col("cohort"), "count"))).alias("active"),
        F.max("month").alias("latest"),
    )
    latest = F.max("latest").over(Window.partitionBy())
    grid = cohorts.withColumn("months_since", F.sequence(F.lit(0), latest - F.col("cohort")))
    grid = grid.withColumn("customers", F.try_element_at("active", F.lit(0)))
    grid = grid.select("cohort", "customers", "active", F.explode("months_since").alias("months_since"))
    number = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("bigint"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.select(
        name.alias("cohort_month"), "months_since", "customers", number.alias("active"), (number / F.col("customers")).alias("retention")
    )


def retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_cohorts(Warehouse(spark, tables_dir).table("retail_purchases"))
