"""Streaming ledger jobs: month-partitioned load, deduplication, per-account running
totals, late-arrival counters, watermarked day totals and a continuously refreshed
feature table.

Each job has a ``*_stream`` function (streaming DataFrame -> streaming DataFrame) that
holds the logic, and a ``run_*`` function that runs it over a landing folder until it
has caught up and returns the job's current result table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import MONEY, month_key, signed_amount
from ledgerline.plans.ledger import FEATURE_COLUMNS, account_features_from
from ledgerline.plans.reconcile import late_arrival_report
from ledgerline.sources.tables import LEDGER_TXN
from ledgerline.streaming.runner import (
    changelog_writer,
    checkpoint_path,
    data_path,
    day_event_time,
    event_day,
    landing_stream,
    latest_per_key,
    read_changelog,
    read_parquet_or_empty,
    run_until_caught_up,
    use_rocksdb_state,
)

LEDGER_COLUMNS = LEDGER_TXN.fieldNames()
DEDUP_COLUMNS = [
    "transaction_id_int",
    "account_id_int",
    "document_id_int",
    "transaction_date",
    "transaction_amount",
    "transaction_sign",
    "loaded_at",
]


def _net(total) -> F.Column:
    """Net flow in the reporting type; 0 when no row carried both amount and sign."""
    return F.coalesce(total, F.lit(0)).cast(MONEY)


# --------------------------------------------------------------------------- month sink


def month_sink_stream(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``transaction_month`` recomputed from the booking date."""
    return ledger.withColumn("transaction_month", month_key("transaction_date")).select(*LEDGER_COLUMNS)


def run_ledger_month_sink(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load landed ledger rows into a Parquet table partitioned by booking month.

    The file sink commits each micro-batch in its own log together with the source
    offsets, so after any stop the restarted query neither skips nor rewrites a batch;
    readers of the folder only see committed files. Repeated source rows stay repeated.
    """
    rows = month_sink_stream(landing_stream(spark, landing, LEDGER_TXN, files_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", data_path(out))
        .option("compression", "zstd")
        .partitionBy("transaction_month")
    )
    run_until_caught_up(writer, out)
    return read_parquet_or_empty(spark, data_path(out), LEDGER_TXN).select(*LEDGER_COLUMNS)


# --------------------------------------------------------------------------- deduplication


def dedup_stream(ledger: DataFrame) -> DataFrame:
    """First arrival of every transaction id across all batches, with no expiry.

    The state holds every id seen so far, hash-partitioned over the state store, so a
    copy arriving months later is still recognised. Copies of one id are identical
    rows, so whichever copy of a batch is kept is the first arrival.
    """
    return ledger.dropDuplicates(["transaction_id_int"]).select(*DEDUP_COLUMNS)


def run_ledger_dedup(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    use_rocksdb_state(spark)
    rows = dedup_stream(landing_stream(spark, landing, LEDGER_TXN, files_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", data_path(out))
        .option("compression", "zstd")
    )
    run_until_caught_up(writer, out)
    schema = T.StructType([LEDGER_TXN[c] for c in DEDUP_COLUMNS])
    return read_parquet_or_empty(spark, data_path(out), schema)


# --------------------------------------------------------------------------- account net flow

NET_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("account_id_int", T.LongType(), True),
        T.StructField("legs", T.LongType(), True),
        T.StructField("net", MONEY, True),
    ]
)


def account_net_flow_stream(ledger: DataFrame) -> DataFrame:
    """Running legs and net flow per account (update mode: changed accounts only).

    The aggregation is partial on the map side, so the clearing account's legs are
    summed inside each task before the shuffle, however many of them arrive.
    """
    return ledger.groupBy("account_id_int").agg(
        F.count("*").alias("legs"),
        _net(F.sum(signed_amount())).alias("net"),
    )


def run_account_net_flow(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    use_rocksdb_state(spark)
    totals = account_net_flow_stream(landing_stream(spark, landing, LEDGER_TXN, files_per_batch))
    writer = totals.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    run_until_caught_up(writer, out)
    return account_net_flow_table(spark, out)


def account_net_flow_table(spark: SparkSession, out: str) -> DataFrame:
    changelog = read_changelog(spark, out, NET_FLOW_SCHEMA)
    return latest_per_key(changelog, ["account_id_int"], ["legs", "net"])


# --------------------------------------------------------------------------- late arrivals

LATE_ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_month", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("late_rows", T.LongType(), True),
        T.StructField("max_delay_days", T.IntegerType(), True),
    ]
)


def run_ledger_late_arrivals(
    spark: SparkSession, landing: str, out: str, lateness_days: int = 2, files_per_batch: int | None = None
) -> DataFrame:
    """Per booking month, running counts of arrived and late legs and the longest delay,
    updated as legs land: the batch report's aggregation applied to the stream (update
    mode: changed months only), so monitoring sees late loads while they run."""
    use_rocksdb_state(spark)
    counts = late_arrival_report(landing_stream(spark, landing, LEDGER_TXN, files_per_batch), lateness_days)
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    run_until_caught_up(writer, out)
    return late_arrivals_table(spark, out)


def late_arrivals_table(spark: SparkSession, out: str) -> DataFrame:
    changelog = read_changelog(spark, out, LATE_ARRIVALS_SCHEMA)
    return latest_per_key(changelog, ["transaction_month"], ["row_count", "late_rows", "max_delay_days"])


# --------------------------------------------------------------------------- counterparty flows

DOCUMENT_CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("document_id_int", T.LongType(), True),
        T.StructField("credited", T.DecimalType(38, 6), True),
    ]
)


def document_credit_stream(ledger: DataFrame) -> DataFrame:
    """Credited amount per document from the credit legs seen so far, each leg once.

    Deduplication keeps every credit leg's id in the state store, and the per-document
    sum is a running aggregation (update mode: changed documents only). A document has
    two legs, so neither state is skewed.
    """
    return (
        ledger.where(F.col("transaction_sign") == 1)
        .select("document_id_int", "transaction_id_int", "transaction_amount")
        .dropDuplicates(["transaction_id_int"])
        .groupBy("document_id_int")
        .agg(F.sum("transaction_amount").cast("decimal(38,6)").alias("credited"))
    )


def run_counterparty_flows(
    spark: SparkSession, landing: str, out: str, docs: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Keep per-document credited amounts current as legs land; return the payer-to-payee
    flows over everything that has landed (documents and credited money per pair)."""
    use_rocksdb_state(spark)
    credits = document_credit_stream(landing_stream(spark, landing, LEDGER_TXN, files_per_batch))
    writer = credits.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    run_until_caught_up(writer, out)
    return counterparty_flows_table(spark, out, docs)


def counterparty_flows_table(spark: SparkSession, out: str, docs: DataFrame) -> DataFrame:
    """Latest credited amount per document, joined with its payer and payee and summed
    per pair; documents without a payment document are left out, as in the batch job."""
    per_doc = latest_per_key(read_changelog(spark, out, DOCUMENT_CREDIT_SCHEMA), ["document_id_int"], ["credited"])
    return (
        docs.select("document_id_int", "payer_contractor_id_int", "payee_contractor_id_int")
        .join(per_doc, "document_id_int")
        .groupBy("payer_contractor_id_int", "payee_contractor_id_int")
        .agg(F.count("*").alias("documents"), F.sum("credited").cast(MONEY).alias("amount"))
    )


# --------------------------------------------------------------------------- watermarked day totals

DAY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("legs", T.LongType(), True),
        T.StructField("net", MONEY, True),
    ]
)


# By default Spark filters late rows with the previous batch's watermark (so that chained
# stateful operators agree) and closes groups with the current one; a row could then be
# counted for a day already emitted. One stateful operator needs no such lag.
SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def daily_totals_stream(ledger: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Legs and net flow per booking day, dropping rows later than the allowed lateness.

    The watermark trails the newest booking date seen by ``lateness_days``; a row
    booked more than ``lateness_days`` before that date is dropped, and a day is emitted
    (append mode) once the watermark has passed it, that is when no row that would
    still be counted can arrive for it.

    Spark drops rows and closes groups whose event time is at or below the watermark.
    The extra millisecond of delay keeps the day exactly ``lateness_days`` behind the
    newest date open, so only days strictly beyond the lateness are dropped. Run it with
    :data:`SINGLE_WATERMARK` so that dropping and closing use the same watermark.
    """
    return (
        ledger.withColumn("day_start", day_event_time("transaction_date"))
        .withWatermark("day_start", f"{int(lateness_days)} days 1 millisecond")
        .groupBy("day_start")
        .agg(F.count("*").alias("legs"), _net(F.sum(signed_amount())).alias("net"))
        .select(event_day("day_start").alias("transaction_date"), "legs", "net")
    )


def open_days(spark: SparkSession, out: str) -> DataFrame:
    """Days still held in the aggregation state: not yet closed by the watermark.

    Read from the query's checkpoint with Spark's state data source; only the grouping
    key is used. Before the first committed batch there is no state and no open day.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint_path(out))
        return state.select(event_day("key.day_start").alias("transaction_date")).distinct()
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([T.StructField("transaction_date", T.DateType())]))


def daily_totals_table(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Closed days from the sink plus the current totals of the days still open.

    A row of an open day was never dropped (the watermark has not reached its day),
    so the open days' totals are recomputed exactly from their landed rows; the date
    filter is pushed into the Parquet scan. Valid once the query has caught up.
    """
    closed = read_parquet_or_empty(spark, data_path(out), DAY_TOTALS_SCHEMA)
    # one row per closed day; a checkpoint started without a single watermark may have
    # emitted a day more than once, so the pieces are added up
    closed = closed.groupBy("transaction_date").agg(
        F.sum("legs").cast("long").alias("legs"), _net(F.sum("net")).alias("net")
    )
    pending = open_days(spark, out)
    landed = spark.read.schema(LEDGER_TXN).parquet(landing)
    still_open = (
        landed.join(F.broadcast(pending), "transaction_date", "left_semi")
        .groupBy("transaction_date")
        .agg(F.count("*").alias("legs"), _net(F.sum(signed_amount())).alias("net"))
    )
    return closed.unionByName(still_open)


def run_daily_totals_watermark(
    spark: SparkSession,
    landing: str,
    out: str,
    lateness_days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    totals = daily_totals_stream(landing_stream(spark, landing, LEDGER_TXN, files_per_batch), lateness_days)
    writer = (
        totals.writeStream.format("parquet")
        .outputMode("append")
        .option("path", data_path(out))
        .option("compression", "zstd")
    )
    run_until_caught_up(writer, out, SINGLE_WATERMARK)
    return daily_totals_table(spark, landing, out)


# --------------------------------------------------------------------------- feature refresh


class FeatureRefresher:
    """``foreachBatch`` function that keeps the 90-day account feature table current.

    For each micro-batch it

    1. appends the batch to a month-partitioned ledger history, in a folder named after
       the batch id (a retried batch replaces its own earlier attempt); the rows are dealt
       by month over all cores, as a batch may consist of a few large files;
    2. records the batch's latest booking date, so the newest date of the whole history
       is a read of one tiny row per batch instead of a scan of the history;
    3. recomputes the features over the window [newest date - days_back, newest date],
       reading only the months the window touches, late rows included;
    4. writes the new features as a fresh version folder and points the catalog table
       at it, an atomic metadata switch: readers see the old version or the new one,
       never a half-written table.
    """

    def __init__(
        self,
        out: str,
        table_name: str,
        accounts: DataFrame,
        agreements: DataFrame,
        contractors: DataFrame,
        days_back: int = 90,
    ):
        self.out = out.rstrip("/")
        self.table_name = table_name
        self.accounts = accounts
        self.agreements = agreements
        self.contractors = contractors
        self.days_back = days_back

    @property
    def history_path(self) -> str:
        return f"{self.out}/history"

    @property
    def latest_path(self) -> str:
        return f"{self.out}/latest_date"

    def version_path(self, batch_id: int) -> str:
        return f"{self.out}/features/version={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = f"{self.history_path}/batch_id={batch_id}"
        (
            batch.hint("rebalance", "transaction_month")
            .write.mode("overwrite")
            .option("compression", "zstd")
            .partitionBy("transaction_month")
            .parquet(stored)
        )
        (
            spark.read.schema(LEDGER_TXN)
            .parquet(stored)
            .agg(F.max("transaction_date").alias("latest"))
            .write.mode("overwrite")
            .parquet(f"{self.latest_path}/batch_id={batch_id}")
        )
        newest = (
            spark.read.schema("latest DATE, batch_id BIGINT")
            .parquet(self.latest_path)
            .where(F.col("batch_id") <= batch_id)
            .agg(F.max("latest"))
            .first()[0]
        )
        if newest is None:
            return
        cutoff = newest - _dt.timedelta(days=self.days_back)
        history = spark.read.schema(
            T.StructType([*LEDGER_TXN.fields, T.StructField("batch_id", T.LongType())])
        ).parquet(self.history_path)
        window = history.where(
            (F.col("batch_id") <= batch_id)
            & (F.col("transaction_month") >= cutoff.strftime("%Y-%m"))
            & (F.col("transaction_date") >= F.lit(cutoff))
        )
        features = account_features_from(window, self.accounts, self.agreements, self.contractors)
        target = self.version_path(batch_id)
        features.write.mode("overwrite").option("compression", "zstd").parquet(target)
        self.publish(spark, target)

    def publish(self, spark: SparkSession, location: str) -> None:
        if spark.catalog.tableExists(self.table_name):
            spark.sql(f"ALTER TABLE {self.table_name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(self.table_name)
        else:
            spark.catalog.createTable(self.table_name, path=location, source="parquet")

    def table(self, spark: SparkSession) -> DataFrame:
        if not spark.catalog.tableExists(self.table_name):
            return spark.createDataFrame([], FEATURE_SCHEMA)
        # micro-batches run in a clone of the session, whose location switches leave
        # this session's cached relation of the table behind
        spark.catalog.refreshTable(self.table_name)
        return spark.table(self.table_name).select(*FEATURE_COLUMNS)


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("account_id_int", T.LongType()),
        T.StructField("balance", MONEY),
        T.StructField("tx_count", T.LongType()),
        T.StructField("total_income", MONEY),
        T.StructField("total_expense", MONEY),
        T.StructField("last_transaction_date", T.DateType()),
        T.StructField("agreement_id_int", T.LongType()),
        T.StructField("account_nbr", T.StringType()),
        T.StructField("account_type_id_int", T.LongType()),
        T.StructField("contractor_id_int", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)


def run_feature_refresh(
    spark: SparkSession,
    landing: str,
    out: str,
    table_name: str,
    accounts: DataFrame,
    agreements: DataFrame,
    contractors: DataFrame,
    days_back: int = 90,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the feature table ``table_name`` from each micro-batch of landed legs."""
    refresher = FeatureRefresher(out, table_name, accounts, agreements, contractors, days_back)
    rows = landing_stream(spark, landing, LEDGER_TXN, files_per_batch)
    run_until_caught_up(rows.writeStream.foreachBatch(refresher), out)
    return refresher.table(spark)
