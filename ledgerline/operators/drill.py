"""Drill-down filters over any table, and totals of the drilled rows per period.

A drill step filters on one column, drops it and keeps each remaining row once. Values
arrive as text and are converted to the column's own type before comparing, so a value
that is not a valid literal of that type matches nothing. A chain of steps is planned
as all filters, one projection and a single ``distinct`` -- the same set of rows as
step-by-step deduplication, with one shuffle instead of one per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import to_number, typed_literal

MODES = ("include", "exclude")


@dataclass(frozen=True)
class DrillStep:
    column: str
    values: tuple[str, ...] | str
    mode: str = "include"


def _values(values) -> list[str]:
    if isinstance(values, (list, tuple)):
        return [str(v) for v in values]
    return [str(values)]


def drill_condition(df: DataFrame, column: str, values, mode: str = "include") -> Column:
    """Filter condition of one step; include of nothing keeps nothing, exclude of nothing keeps all."""
    if mode not in MODES:
        raise ValueError(f"unknown filter mode {mode!r}; expected one of {MODES}")
    data_type = df.schema[column].dataType
    c = F.col(column)
    matches = [F.coalesce(c == typed_literal(v, data_type), F.lit(False)) for v in _values(values)]
    if mode == "include":
        if not matches:
            return F.lit(False)
        cond = matches[0]
        for m in matches[1:]:
            cond = cond | m
        return cond
    if not matches:
        return F.lit(True)
    cond = c.isNotNull()
    for m in matches:
        cond = cond & ~m
    return cond


def filter_values(df: DataFrame, column: str, values, mode: str = "include") -> DataFrame:
    """Rows kept by one filter; all columns and repeated rows stay."""
    return df.where(drill_condition(df, column, values, mode))


def drill_step(df: DataFrame, column: str, values, mode: str = "include") -> DataFrame:
    return filter_values(df, column, values, mode).drop(column).distinct()


def drill_chain(df: DataFrame, steps: Sequence[DrillStep | tuple]) -> DataFrame:
    """Apply steps in order; a step naming a column an earlier step dropped is an error."""
    steps = [s if isinstance(s, DrillStep) else DrillStep(*s) for s in steps]
    dropped: list[str] = []
    cond = F.lit(True)
    for step in steps:
        if step.column in dropped or step.column not in df.columns:
            raise ValueError(f"column {step.column!r} is not available at this drill step")
        cond = cond & drill_condition(df, step.column, step.values, step.mode)
        dropped.append(step.column)
    return df.where(cond).drop(*dropped).distinct()


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the total of each present column after number conversion, 0 when all missing."""
    present = [c for c in columns if c in df.columns]
    return df.agg(
        *[
            F.coalesce(F.sum(to_number(F.col(c), df.schema[c].dataType)), F.lit(0.0)).alias(c)
            for c in present
        ]
    )


def period_totals(df: DataFrame, date_column: str, measures: Sequence[str], quarterly: bool = False) -> DataFrame:
    """Totals of the present measures per calendar year (and quarter); NULL dates dropped."""
    d = F.col(date_column)
    data_type = df.schema[date_column].dataType
    if isinstance(data_type, T.StringType):
        d = F.try_to_date(d)
    elif not isinstance(data_type, T.DateType):
        d = F.to_date(d)
    keys = [F.year(d).cast("int").alias("year")]
    if quarterly:
        keys.append(F.quarter(d).cast("int").alias("quarter"))
    present = [m for m in measures if m in df.columns]
    return (
        df.where(d.isNotNull())
        .groupBy(*keys)
        .agg(
            *[
                F.coalesce(F.sum(to_number(F.col(m), df.schema[m].dataType)), F.lit(0.0)).alias(m)
                for m in present
            ]
        )
    )
