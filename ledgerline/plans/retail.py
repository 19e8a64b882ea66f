"""Retail loyalty jobs: cleaning, spend, churn and customer metrics.

The purchase feed is skewed: one guest card holds about 4% of all purchases. The jobs
therefore reduce purchases per customer (or per customer and day) before they meet
the shopper dimension, and never sort all purchases of one customer in one task.

Cleaning follows the feed's rules: identical repeated deliveries are dropped first,
*then* a missing amount counts as 0 where the metric says so.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_date
from ledgerline.operators.versions import compare_versions
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

CHURN_CUTOFF = "2023-12-01"
RFM_AS_OF = _dt.date(2025, 1, 1)


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct rows of the purchase feed; NULLs compare equal, nothing is trimmed or filled."""
    return purchases.dropDuplicates()


def cleaned_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct rows, then NULL amount set to 0."""
    return dedup_purchases(purchases).withColumn("amount", F.coalesce("amount", F.lit(0.0)))


def customer_attribute(shoppers: DataFrame, attribute: str) -> DataFrame:
    """Distinct ``(customer_id, attribute)`` pairs of the shopper table."""
    return shoppers.select("customer_id", attribute).distinct()


PURCHASES_DEDUP_SQL = "SELECT DISTINCT * FROM retail_purchases"


def purchases_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_purchases(Warehouse(spark, tables_dir).table("retail_purchases"))


TABLE_VERSION_COMPARISON_SQL = """
WITH old AS (SELECT transaction_id, count(*) AS n, any_value(t) AS t FROM retail_purchases t GROUP BY transaction_id),
new AS (
  SELECT transaction_id, count(*) AS n, any_value(t) AS t
  FROM (SELECT DISTINCT * REPLACE (coalesce(amount, 0) AS amount) FROM retail_purchases) t GROUP BY transaction_id)
SELECT transaction_id, old.n AS old_rows, new.n AS new_rows,
       CASE WHEN old.t.amount IS DISTINCT FROM new.t.amount THEN ['amount'] ELSE [] END AS changed_columns
FROM old JOIN new USING (transaction_id) WHERE old_rows <> new_rows OR len(changed_columns) > 0
"""


def table_version_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning changes in the purchase feed, by transaction."""
    purchases = Warehouse(spark, tables_dir).table("retail_purchases")
    return compare_versions(purchases, cleaned_purchases(purchases), "transaction_id")


def _spend_by(purchases: DataFrame, shoppers: DataFrame, attribute: str) -> DataFrame:
    """Total, count and mean of cleaned purchases per (customer, attribute).

    Purchases are summed per customer first (map-side partial aggregation), so the join
    with the shopper pairs moves one row per customer, not one per purchase.
    """
    per_customer = (
        cleaned_purchases(purchases)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spent"), F.count("*").alias("num_transactions"))
    )
    return per_customer.join(customer_attribute(shoppers, attribute), "customer_id", "left").select(
        "customer_id",
        attribute,
        "total_spent",
        (F.col("total_spent") / F.col("num_transactions")).alias("avg_spent"),
        "num_transactions",
    )


CUSTOMER_SPEND_SQL = """
WITH c AS (SELECT customer_id, coalesce(amount, 0.0) AS amount FROM (SELECT DISTINCT * FROM retail_purchases)),
s AS (SELECT DISTINCT customer_id, city FROM shoppers)
SELECT c.customer_id, s.city, sum(c.amount) AS total_spent, sum(c.amount) / count(*) AS avg_spent,
       count(*) AS num_transactions
FROM c LEFT JOIN s ON s.customer_id = c.customer_id GROUP BY c.customer_id, s.city
"""


def customer_spend(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    return _spend_by(purchases, shoppers, "city")


def customer_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    result = customer_spend(wh.table("retail_purchases"), wh.table("shoppers"))
    return write_parquet(result, wh.output("customer_spend"), mode="overwrite")


LOYALTY_METRICS_SQL = """
WITH c AS (SELECT customer_id, store_id, coalesce(amount, 0.0) AS amount FROM (SELECT DISTINCT * FROM retail_purchases)),
s AS (SELECT DISTINCT customer_id, segment FROM shoppers)
SELECT c.customer_id, s.segment, sum(c.amount) AS total_spent, sum(c.amount) / count(*) AS avg_spent,
       count(*) AS num_transactions
FROM c LEFT JOIN s ON s.customer_id = c.customer_id LEFT JOIN shops sh ON sh.store_id = c.store_id
GROUP BY c.customer_id, s.segment
"""


def loyalty_metrics(purchases: DataFrame, shoppers: DataFrame, shops: DataFrame | None = None) -> DataFrame:
    """Spend per (customer, loyalty segment).

    The store enrichment adds the city to each purchase but cannot change the counts:
    a store id names at most one shop, so a left join with shops neither adds nor drops
    purchases. The metrics are therefore computed without that join; ``shops`` is
    accepted for symmetry with the enriched churn job.
    """
    return _spend_by(purchases, shoppers, "segment")


def loyalty_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return loyalty_metrics(wh.table("retail_purchases"), wh.table("shoppers"), wh.table("shops"))


CHURN_FLAGS_SQL = f"""
WITH c AS (SELECT transaction_id, customer_id, store_id, coalesce(amount, 0.0) AS amount, date
           FROM (SELECT DISTINCT * FROM retail_purchases)),
w AS (SELECT *, lag(date) OVER (PARTITION BY customer_id ORDER BY date DESC NULLS LAST, transaction_id DESC)
                AS last_purchase FROM c),
seg AS (SELECT DISTINCT customer_id, segment FROM shoppers)
SELECT w.transaction_id, w.customer_id, w.store_id, w.amount, w.date, seg.segment, sh.city, w.last_purchase,
       CAST(CASE WHEN w.last_purchase < '{CHURN_CUTOFF}' THEN 1 ELSE 0 END AS INTEGER) AS churn_flag
FROM w LEFT JOIN seg ON seg.customer_id = w.customer_id LEFT JOIN shops sh ON sh.store_id = w.store_id
"""


def next_later_purchase(cleaned: DataFrame) -> DataFrame:
    """Add ``last_purchase``: the date of the preceding purchase in newest-first order.

    Within a customer, purchases are ordered by date descending (NULL dates last), then
    transaction id descending; the preceding row of a purchase is either a same-day
    purchase with a higher id (same date) or, for the highest id of a day, the first
    purchase of the next later day present. So the value follows from one row per
    (customer, day) -- its highest id and the day before it in that order -- and a
    customer's window spans its distinct days, not its purchases. That keeps a guest
    card with millions of purchases from landing in a single sorting task.
    """
    days = cleaned.groupBy("customer_id", "date").agg(F.max("transaction_id").alias("_top"))
    order = Window.partitionBy("customer_id").orderBy(F.col("date").desc_nulls_last())
    days = days.withColumn("_prev_day", F.lag("date").over(order)).withColumnsRenamed(
        {"customer_id": "_c", "date": "_d"}
    )
    joined = cleaned.join(
        days,
        F.col("customer_id").eqNullSafe(F.col("_c")) & F.col("date").eqNullSafe(F.col("_d")),
    )
    last = F.when(F.col("transaction_id") < F.col("_top"), F.col("date")).otherwise(F.col("_prev_day"))
    return joined.withColumn("last_purchase", last).drop("_c", "_d", "_top", "_prev_day")


def churn_flags(
    purchases: DataFrame, shoppers: DataFrame, shops: DataFrame, cutoff: str = CHURN_CUTOFF
) -> DataFrame:
    flagged = next_later_purchase(cleaned_purchases(purchases)).withColumn(
        "churn_flag", F.when(F.col("last_purchase") < F.lit(cutoff), 1).otherwise(0).cast("int")
    )
    return (
        flagged.join(customer_attribute(shoppers, "segment"), "customer_id", "left")
        .join(shops.select("store_id", "city"), "store_id", "left")
        .select(
            "transaction_id",
            "customer_id",
            "store_id",
            "amount",
            "date",
            "segment",
            "city",
            "last_purchase",
            "churn_flag",
        )
    )


def churn_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    result = churn_flags(wh.table("retail_purchases"), wh.table("shoppers"), wh.table("shops"))
    return write_parquet(result, wh.output("churn_flags"), mode="overwrite")


CHURNED_CUSTOMERS_SQL = f"""
SELECT customer_id, max(date) AS last_purchase_date, max(date) < '{CHURN_CUTOFF}' AS churned
FROM retail_purchases WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id
"""


def churned_customers(purchases: DataFrame, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    """Last purchase per customer and whether it is before the cutoff (ISO text compares as dates)."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("date").alias("last_purchase_date"))
        .withColumn("churned", F.col("last_purchase_date") < F.lit(cutoff))
    )


def churned_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churned_customers(Warehouse(spark, tables_dir).table("retail_purchases"))


REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT transaction_id) AS n
           FROM (SELECT DISTINCT * FROM retail_purchases WHERE customer_id IS NOT NULL) GROUP BY customer_id),
seg AS (SELECT DISTINCT customer_id, segment FROM shoppers),
j AS (SELECT c.customer_id, c.n, seg.segment FROM c LEFT JOIN seg ON seg.customer_id = c.customer_id)
SELECT segment, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM j GROUP BY segment
"""


def repeat_purchase_rate(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Share of buyers per segment with two or more distinct purchases."""
    per_customer = (
        dedup_purchases(purchases.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("_n"))
    )
    return (
        per_customer.join(customer_attribute(shoppers, "segment"), "customer_id", "left")
        .groupBy("segment")
        .agg(F.count("*").alias("buyers"), F.count_if(F.col("_n") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))
    )


def repeat_purchase_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return repeat_purchase_rate(wh.table("retail_purchases"), wh.table("shoppers"))


STORE_CITY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM retail_purchases)
SELECT s.city, count(*) AS purchases, sum(p.amount) AS revenue, count(DISTINCT p.customer_id) AS buyers
FROM p LEFT JOIN shops s ON s.store_id = p.store_id GROUP BY s.city
"""


def store_city_revenue(purchases: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue, purchases and distinct buyers per store city (NULL for unknown stores)."""
    return (
        dedup_purchases(purchases)
        .join(shops.select("store_id", "city"), "store_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )


def store_city_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return store_city_revenue(wh.table("retail_purchases"), wh.table("shops"))


CUSTOMER_RFM_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM retail_purchases WHERE customer_id IS NOT NULL)
SELECT customer_id,
       CAST(datediff('day', TRY_CAST(max(date) AS DATE), DATE '{RFM_AS_OF.isoformat()}') AS INTEGER) AS recency_days,
       count(*) AS frequency, coalesce(sum(amount), 0.0) AS monetary
FROM p GROUP BY customer_id
"""


def customer_rfm(purchases: DataFrame, as_of: _dt.date | str = RFM_AS_OF) -> DataFrame:
    """Recency in days, number of distinct purchases and net spend of every buyer."""
    return (
        dedup_purchases(purchases.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("_last"),
            F.count("*").alias("frequency"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(F.lit(as_date(as_of)), F.try_to_date("_last", "yyyy-MM-dd")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(Warehouse(spark, tables_dir).table("retail_purchases"))


SEGMENT_CHURN_RATE_SQL = f"""
WITH c AS (SELECT customer_id, max(date) < '{CHURN_CUTOFF}' AS churned FROM retail_purchases
           WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id),
seg AS (SELECT DISTINCT customer_id, segment FROM shoppers),
j AS (SELECT c.churned, seg.segment FROM c LEFT JOIN seg ON seg.customer_id = c.customer_id)
SELECT segment, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
       count(*) FILTER (WHERE churned) / count(*) AS churn_share
FROM j GROUP BY segment
"""


def segment_churn_rate(purchases: DataFrame, shoppers: DataFrame, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    return (
        churned_customers(purchases, cutoff)
        .join(customer_attribute(shoppers, "segment"), "customer_id", "left")
        .groupBy("segment")
        .agg(F.count("*").alias("customers"), F.count_if("churned").alias("churned"))
        .withColumn("churn_share", (F.col("churned") / F.col("customers")).cast("double"))
    )


def segment_churn_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    return segment_churn_rate(wh.table("retail_purchases"), wh.table("shoppers"))
