"""Rule-driven data-quality checks.

Two rule vocabularies are supported:

* **measuring rules** (``not_null``, ``uniqueness``, ``cardinality``, ``min_max``,
  ``custom_expr``, ``empty_check``) report a measurement as text, one row per rule;
* **pass-or-fail checks** (``empty_check``, ``null_check``, ``unique_check``,
  ``cardinality_check``, ``min_max_check``, ``custom_rule``) report an observed count
  and whether it passed.

Configurations come in two spellings -- ``tableName``/``rules``/``ruleType``/
``expression`` and ``table_name``/``checks``/``type``/``rule`` -- and both are read.

Every rule of a table is evaluated in **one aggregate over one scan** of the table;
the per-rule rows are then unpacked from an array of structs with ``inline``. Spark
shares the scan and runs all distinct counts in the same Expand-based aggregation.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURING_RULES = ("not_null", "uniqueness", "cardinality", "min_max", "custom_expr", "empty_check")
CHECK_TYPES = (
    "empty_check",
    "null_check",
    "unique_check",
    "cardinality_check",
    "min_max_check",
    "custom_rule",
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """One configured rule or check; ``columns`` holds the list form of null and unique checks."""

    rule_type: str
    column: str | None = None
    columns: tuple[str, ...] = ()
    expression: str | None = None
    minimum: float | str | None = None
    maximum: float | str | None = None
    enabled: bool = True


@dataclass(frozen=True)
class TableRules:
    table: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)


def parse_config(config: Mapping) -> list[TableRules]:
    """Read a rule configuration in either spelling, keeping table and rule order."""
    out = []
    for t in config.get("tables", []):
        name = t.get("tableName", t.get("table_name"))
        rules = []
        for r in t.get("rules", t.get("checks", [])):
            columns = r.get("columns") or ()
            rules.append(
                Rule(
                    rule_type=r.get("ruleType", r.get("type")),
                    column=r.get("column"),
                    columns=tuple(columns),
                    expression=r.get("expression", r.get("rule")),
                    minimum=r.get("min"),
                    maximum=r.get("max"),
                    enabled=bool(r.get("enabled", True)),
                )
            )
        out.append(TableRules(name, tuple(rules)))
    return out


def distinct_with_null(*cols: str) -> Column:
    """Exact distinct values (or value combinations), NULL counted as a value."""
    if len(cols) == 1:
        c = F.col(cols[0])
        return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    return F.count_distinct(F.struct(*cols))


def bind_current_date(expression: str, as_of: _dt.date | None) -> str:
    """Make ``current_date`` in a rule mean ``as_of`` (a date literal we format ourselves)."""
    if as_of is None:
        return expression
    return re.sub(r"(?i)\bcurrent_date\b(\s*\(\s*\))?", f"DATE'{as_of.isoformat()}'", expression)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _count_text(c: Column, unit: str) -> Column:
    return F.concat(c.cast("bigint").cast("string"), F.lit(unit))


def _measure(rule: Rule) -> tuple[str, str | None, Column | None]:
    """(rule_type, column, result expression), or ``unknown`` when it cannot run."""
    t, c, e = rule.rule_type, rule.column, rule.expression
    if t == "not_null" and c:
        return t, c, _count_text(F.count_if(F.col(c).isNull()), " nulls")
    if t == "uniqueness" and c:
        u = distinct_with_null(c).cast("string")
        return t, c, F.concat(u, F.lit(" / "), F.count("*").cast("string"), F.lit(" unique"))
    if t == "cardinality" and c:
        return t, c, _count_text(distinct_with_null(c), " distinct")
    if t == "min_max" and c:
        return t, c, F.concat(F.lit("min="), _text(F.min(c)), F.lit(", max="), _text(F.max(c)))
    if t == "custom_expr" and e:
        return t, e, _count_text(F.count_if(~F.expr(e)), " violations")
    if t == "empty_check":
        return t, "*", _count_text(F.count("*"), " rows")
    return "unknown", c, None


def measure_table(df: DataFrame, table: str, rules: Iterable[Rule], run_time: _dt.datetime) -> DataFrame:
    """One report row per measuring rule of ``table``, all from one aggregate."""
    stamp = run_time.strftime("%Y-%m-%d %H:%M:%S")
    entries = []
    for rule in rules:
        rule_type, column, result = _measure(rule)
        if result is None:
            result = F.lit("not executed")
        entries.append(
            F.struct(
                F.lit(rule_type).alias("rule_type"),
                F.lit(column).cast("string").alias("column"),
                result.alias("result"),
            )
        )
    if not entries:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return df.agg(F.array(*entries).alias("_r")).select(
        F.lit(table).alias("table"),
        F.inline("_r"),
        F.lit(stamp).alias("timestamp"),
    ).select("table", "rule_type", "column", "result", "timestamp")


def run_suite(
    config: Mapping,
    read: Callable[[str], DataFrame],
    run_time: _dt.datetime,
) -> DataFrame:
    """Measuring rules over every configured table, as one union of per-table aggregates."""
    parts = [measure_table(read(t.table), t.table, t.rules, run_time) for t in parse_config(config)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_report(report: DataFrame, table_name: str, path: str | None = None) -> None:
    """Append report rows to a history table.

    A table that the catalog does not know yet is created, over ``path`` if given. Rows that
    earlier applications left in that folder are then part of the table.
    """
    spark = report.sparkSession
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(table_name, path=path, source="parquet", schema=report.schema)
    report.select(*spark.table(table_name).columns).write.insertInto(table_name)


# ----------------------------------------------------------------- pass-or-fail checks

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _bound(value: float | str, data_type: T.DataType) -> Column:
    """A configured bound; one given as text is read in the type that it is compared with."""
    if not isinstance(value, str):
        return F.lit(value)
    return F.lit(Decimal(value)) if isinstance(data_type, T.DecimalType) else F.lit(value).cast(data_type)


def _outside(value: Column, rule: Rule, data_type: T.DataType) -> Column:
    """Whether ``value`` is beyond a bound of ``rule``; a missing bound is open."""
    below = F.lit(False) if rule.minimum is None else value < _bound(rule.minimum, data_type)
    return below if rule.maximum is None else below | (value > _bound(rule.maximum, data_type))


def _rule_checks(rule: Rule, as_of: _dt.date | None, schema: T.StructType) -> list[tuple[str, str, Column, Callable[[Column, Column], Column]]]:
    """(check_type, column text, observed expression, verdict(observed, rows))."""
    t = rule.rule_type
    if t == "empty_check":
        return [(t, "*", F.count("*"), lambda o, n: o > 0)]
    if t == "null_check":
        cols = rule.columns or ((rule.column,) if rule.column else ())
        return [(t, c, F.count_if(F.col(c).isNull()), lambda o, n: o == 0) for c in cols]
    if t == "unique_check":
        cols = rule.columns or ((rule.column,) if rule.column else ())
        return [(t, ",".join(cols), distinct_with_null(*cols), lambda o, n: o == n)]
    if t == "cardinality_check":
        counted = distinct_with_null(rule.column)
        return [(t, rule.column, counted, lambda o, n: ~_outside(o, rule, T.LongType()))]
    if t == "min_max_check":
        outside = _outside(F.col(rule.column), rule, schema[rule.column].dataType)
        return [(t, rule.column, F.count_if(outside), lambda o, n: o == 0)]
    if t == "custom_rule":
        expr = bind_current_date(rule.expression, as_of)
        return [(t, rule.expression, F.count_if(~F.expr(expr)), lambda o, n: o == 0)]
    raise ValueError(f"unknown check type {t!r}")


def check_table(df: DataFrame, table: str, rules: Iterable[Rule], as_of: _dt.date | None = None) -> DataFrame:
    """One row per enabled check of ``table``: observed count and verdict, from one aggregate."""
    specs = [s for r in rules if r.enabled for s in _rule_checks(r, as_of, df.schema)]
    if not specs:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    aggs = [F.count("*").alias("_rows")] + [s[2].cast("bigint").alias(f"_o{i}") for i, s in enumerate(specs)]
    observed = df.agg(*aggs)
    rows = F.col("_rows")
    entries = [
        F.struct(
            F.lit(check_type).alias("check_type"),
            F.lit(column).cast("string").alias("column"),
            F.col(f"_o{i}").alias("observed"),
            verdict(F.col(f"_o{i}"), rows).alias("passed"),
        )
        for i, (check_type, column, _, verdict) in enumerate(specs)
    ]
    return observed.select(F.lit(table).alias("table"), F.inline(F.array(*entries))).select(
        "table", "check_type", "column", "observed", "passed"
    )


def run_checks(config: Mapping, read: Callable[[str], DataFrame], as_of: _dt.date | None = None) -> DataFrame:
    parts = [check_table(read(t.table), t.table, t.rules, as_of) for t in parse_config(config)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_gate(
    spark: SparkSession,
    config: Mapping,
    read: Callable[[str], DataFrame],
    as_of: _dt.date | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """One verdict per configured table; with ``fail_fast`` later tables are left unchecked.

    Without ``fail_fast`` all tables are judged in one Spark job. With it, tables are
    judged in config order, one small job each, until the first failing one.
    """
    tables = parse_config(config)
    schema = "table string, passed boolean, failed_checks bigint"
    if not fail_fast:
        checks = run_checks(config, read, as_of)
        verdicts = checks.groupBy("table").agg(
            F.bool_and("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed_checks")
        )
        order = spark.createDataFrame([(t.table, i) for i, t in enumerate(tables)], "table string, _i int")
        return (
            order.join(verdicts, "table", "left")
            .select(
                "table",
                F.coalesce("passed", F.lit(True)).alias("passed"),
                F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
                "_i",
            )
            .orderBy("_i")
            .drop("_i")
        )
    rows, stopped = [], False
    for t in tables:
        if stopped:
            rows.append((t.table, None, None))
            continue
        failed = check_table(read(t.table), t.table, t.rules, as_of).where(~F.col("passed")).count()
        rows.append((t.table, failed == 0, failed))
        stopped = failed > 0
    return spark.createDataFrame(rows, schema)


# ----------------------------------------------------------------- row-level rules


def reasons(named_conditions: list[tuple[str, Column]]) -> Column:
    """Sorted list of the names whose condition is true (NULL conditions do not fire)."""
    fired = F.array(*[F.when(cond, F.lit(name)) for name, cond in named_conditions])
    return F.array_sort(F.filter(fired, lambda x: x.isNotNull()))


def repeated_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_repeated``: the key occurs on more than one row.

    Counting per key is a partial aggregate; joining the counts back lets adaptive
    execution split the partition of a hot key on the large side.
    """
    counts = df.groupBy(key).agg((F.count("*") > 1).alias("_repeated"))
    return df.join(counts, df[key].eqNullSafe(counts[key]), "left").drop(counts[key])
