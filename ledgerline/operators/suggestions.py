"""A quality config that tables satisfy today, drawn up from a profile of their columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exact_text(field: T.StructField) -> Column:
    """A value as text that only equal values share."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0)  # the two zeros are equal
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def column_values(df: DataFrame, table: str) -> DataFrame:
    """Every value of every column: ``table``, ``column`` and ``value``."""
    pairs = [F.struct(F.lit(f.name).alias("column"), _exact_text(f).alias("value")) for f in df.schema.fields]
    return df.select(F.lit(table).alias("table"), F.inline(F.array(*pairs)))


def column_ranges(df: DataFrame, table: str) -> DataFrame:
    """Smallest and largest value, as text, of each column of numbers or dates that has any."""
    entries = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.NumericType, T.DateType)):
            column = F.col(f"`{field.name}`")
            low = F.min(column).cast("string")
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                low = F.when(F.count_if(F.isnan(column)) == 0, low)
            names = F.lit(field.name).alias("column"), F.lit(field.dataType.typeName()).alias("type")
            entries.append(F.struct(*names, low.alias("low"), F.max(column).cast("string").alias("high")))
    nothing = F.from_json(F.lit("[]"), "array<struct<column: string, type: string, low: string, high: string>>")
    ranges = df.agg((F.array(*entries) if entries else F.any_value(nothing)).alias("columns"))
    return ranges.select(F.lit(table).alias("table"), F.inline("columns")).where("low IS NOT NULL")


def plain_text(value: str, type_name: str) -> str:
    """Numbers without exponent and trailing zeros, doubles with the fewest digits that identify them."""
    if type_name == "date":
        return value
    number = format(Decimal(repr(float(value)) if type_name in ("float", "double") else value), "f")
    number = number.rstrip("0").rstrip(".") if "." in number else number
    return "0" if number == "-0" else number


def suggest_checks(read: Callable[[str], DataFrame], tables: Sequence[str]) -> dict:
    """Quality config with every check that the ``tables`` pass as they are.

    A table with rows must not be empty. Columns without NULLs get a null check, those without
    repeats a unique check. Every column gets its number of distinct values as bounds, and
    numbers and dates get their range. Tables without rows are left out.

    Values of all columns are counted in one grouping, where a value that most rows share is
    summed before the shuffle. The driver gathers one row per column, which does not grow with
    the data.
    """
    values = reduce(DataFrame.unionAll, [column_values(read(table), table) for table in tables])
    counts = values.groupBy("table", "column", "value").count().groupBy("table", "column").agg(
        F.sum("count").alias("rows"), F.count("*").alias("distinct_values"), F.bool_or(F.col("value").isNull()).alias("nulls")
    )
    profile = {(r.table, r.column): r for r in counts.collect()}
    ranges = reduce(DataFrame.unionAll, [column_ranges(read(table), table) for table in tables])
    bounds = {(r.table, r.column): [plain_text(x, r.type) for x in (r.low, r.high)] for r in ranges.collect()}
    config = []
    for table in tables:
        checks = []
        for name in read(table).columns:
            if (table, name) not in profile:
                continue
            found, column = profile[table, name], {"column": name}
            if not found.nulls:
                checks.append({"type": "null_check", **column})
            if found.distinct_values == found.rows:
                checks.append({"type": "unique_check", **column})
            checks.append({"type": "cardinality_check", **column, "min": found.distinct_values, "max": found.distinct_values})
            if (table, name) in bounds:
                low, high = bounds[table, name]
                checks.append({"type": "min_max_check", **column, "min": low, "max": high})
        if checks:
            config.append({"table_name": table, "checks": [{"type": "empty_check"}, *checks]})
    return {"tables": config}
