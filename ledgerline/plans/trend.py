"""How the quality of a table developed: the same measurements at many dates, from one scan.

A row is part of every run after it was loaded. NULLs and rows up to a date are therefore sums
over the days before it, and so are distinct values, when each one is counted on the day on
which it was first loaded.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import utc_date
from ledgerline.operators.quality import append_report
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import Warehouse

#: Pairs of rule type and column; ``empty_check`` counts the rows.
LEDGER_RULES = (
    ("not_null", "transaction_amount"),
    ("not_null", "transaction_type_id_int"),
    ("cardinality", "transaction_id_int"),
    ("cardinality", "account_id_int"),
    ("empty_check", "*"),
)
RULE_KEY = ["rule_type", "column"]


def loaded_by_day(table: DataFrame, rules: Sequence[tuple[str, str]], loaded_at: str = "loaded_at") -> DataFrame:
    """What each day added to every rule's figure: ``rule_type``, ``column``, ``day``, ``added``.

    ``rule_type`` is NULL in one more row per day on which anything was loaded. Rows are grouped
    by day and by each counted column at once, so the table is read a single time.
    """
    counted = list(dict.fromkeys(c for rule, c in rules if rule == "cardinality"))
    nulls = list(dict.fromkeys(c for rule, c in rules if rule == "not_null"))
    unknown = {rule for rule, _ in rules} - {"cardinality", "not_null", "empty_check"}
    if unknown:
        raise ValueError(f"rules without a trend: {sorted(unknown)}")
    groups = [f"_group{k}" for k in range(len(counted) + 1)]
    day = utc_date(loaded_at)
    rows = table.select(
        *[c.alias(name) for c, name in zip([day, *map(F.col, counted)], groups, strict=True)],
        day.alias("_loaded"),
        *[F.col(c).isNull().alias(f"_null{k}") for k, c in enumerate(nulls)],
    )
    firsts = rows.groupingSets([[g] for g in groups], *groups).agg(
        F.grouping_id().alias("_set"),
        F.min("_loaded").alias("day"),
        F.count("*").alias("_rows"),
        *[F.count_if(f"_null{k}").alias(f"_null{k}") for k in range(len(nulls))],
    )
    added = firsts.groupBy("_set", "day").agg(
        F.count("*").alias("_values"), F.sum("_rows").alias("_rows"), *[F.sum(f"_null{k}").alias(f"_null{k}") for k in range(len(nulls))]
    )

    def of_group(k: int, value: str) -> Column:
        # The bits of a grouping id are set for the columns that its rows are not grouped by.
        return F.when(F.col("_set") == 2 ** len(groups) - 1 - 2 ** (len(groups) - 1 - k), F.col(value))

    figures = [(None, None, of_group(0, "_rows"))]
    for rule, column in rules:
        if rule == "cardinality":
            figures.append((rule, column, of_group(1 + counted.index(column), "_values")))
        else:
            figures.append((rule, column, of_group(0, f"_null{nulls.index(column)}" if rule == "not_null" else "_rows")))
    entries = [
        F.struct(F.lit(rule).cast("string").alias("rule_type"), F.lit(column).cast("string").alias("column"), value.alias("added"))
        for rule, column, value in figures
    ]
    return added.select("day", F.inline(F.array(*entries))).where("added IS NOT NULL")


def month_starts(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """First days of the months after ``first``'s month up to the one after ``last``'s."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [_dt.date(m // 12, m % 12 + 1, 1) for m in months]


def measured_at_dates(added: DataFrame, rules: Sequence[tuple[str, str]], run_dates: Sequence[_dt.date]) -> DataFrame:
    """Every rule's figure at 00:00 UTC of each run date: ``run_date``, ``rule_type``, ``column``, ``value``."""
    dates = F.array(*map(F.lit, sorted(set(run_dates))))
    next_run = F.array_min(F.filter(dates, lambda d: d > F.col("day")))
    per_run = added.groupBy(next_run.alias("run_date"), *RULE_KEY).agg(F.sum("added").alias("added"))
    keys = added.sparkSession.createDataFrame(list(dict.fromkeys(rules)), "rule_type string, column string")
    grid = keys.select(F.explode(dates).alias("run_date"), *RULE_KEY)
    so_far = F.sum("added").over(Window.partitionBy(*RULE_KEY).orderBy("run_date"))
    joined = grid.join(per_run, ["run_date", *RULE_KEY], "left")
    return joined.select("run_date", *RULE_KEY, F.coalesce(so_far, F.lit(0)).cast("bigint").alias("value"))


def dq_report_trend(
    wh: Warehouse,
    table: str = "ledger_txn",
    rules: Sequence[tuple[str, str]] = LEDGER_RULES,
    run_dates: Sequence[_dt.date] | None = None,
) -> DataFrame:
    """Measure ``table`` as it was at each run date, add the figures to the lasting history, and
    return them with each rule's figure at the run date before.

    A run at a date covers all rows loaded before it. By default there is one on the first of
    every month, from the month after the first load to the one after the last. History rows
    also tell when they were measured; of several measurements for a date the latest counts.
    A table without rows adds and returns nothing.
    """
    schema = "run_date date, rule_type string, column string, value bigint, previous_value bigint"
    added = write_parquet(loaded_by_day(wh.table(table), rules), wh.output("dq_report_trend", table), "overwrite")
    first, last = added.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return wh.spark.createDataFrame([], schema)
    run_dates = sorted(set(month_starts(first, last) if run_dates is None else run_dates))
    measured = measured_at_dates(added, rules, run_dates).select(
        F.lit(table).alias("table"), "run_date", *RULE_KEY, "value", F.current_timestamp().alias("measured_at")
    )
    history = f"{wh.register()}.dq_trend_history"
    append_report(measured.coalesce(1), history, wh.history("dq_trend_history"))
    own = F.struct("rule_type", "column").isin([F.struct(F.lit(rule), F.lit(column)) for rule, column in rules])
    runs = wh.spark.table(history).where((F.col("table") == table) & F.col("run_date").isin(run_dates) & own)
    latest = runs.groupBy("run_date", *RULE_KEY).agg(F.max_by("value", "measured_at").alias("value"))
    before = F.lag("value").over(Window.partitionBy(*RULE_KEY).orderBy("run_date"))
    return latest.withColumn("previous_value", before)


def dq_report_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quality figures of the ledger."""
    return dq_report_trend(Warehouse(spark, tables_dir))
