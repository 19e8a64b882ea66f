"""Comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose number of rows or whose content differs between two versions.

    Both have the same columns, in any order; rows of one version that share a key are copies.
    ``old_rows`` and ``new_rows`` count a key's rows. ``changed_columns`` names the columns whose
    values differ, in alphabetical order; it is empty if a version lacks the key. NULL equals
    NULL, NaN equals NaN, and text must be the same in every character.

    Both versions are grouped by key in one shuffle, with copies merged before it.
    """
    values = sorted(c for c in old.columns if c != key)
    if values != sorted(c for c in new.columns if c != key):
        raise ValueError("both versions must have the same columns")

    def side(version: DataFrame, is_new: bool) -> DataFrame:
        return version.select(F.col(key).alias("key"), F.struct(*values).alias("row"), F.lit(is_new).alias("is_new"))

    both = side(old, False).unionByName(side(new, True)).groupBy("key").agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
        F.first(F.when(~F.col("is_new"), F.col("row")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("is_new"), F.col("row")), ignorenulls=True).alias("new"),
    )
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]
    changed = F.array_compact(F.array(*differs)) if values else F.array().cast("array<string>")
    in_both = (F.col("old_rows") > 0) & (F.col("new_rows") > 0)
    compared = both.select(
        F.col("key").alias(key),
        "old_rows",
        "new_rows",
        F.when(in_both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.where((F.col("old_rows") != F.col("new_rows")) | (F.size("changed_columns") > 0))
