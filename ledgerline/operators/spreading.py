"""Partitions of bounded size, for steps that hold the keys of a partition in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread_rows(df: DataFrame, *keys: str | Column, rows: int = 500_000) -> DataFrame:
    """``df`` dealt by ``keys`` over enough partitions that each has about ``rows`` rows.

    Grouping nearly unique keys takes memory for every row of a partition, and a partition as
    read or as merged after a shuffle can have millions. Dealt this way, a larger table takes
    more tasks, not larger ones. Counting the rows of a stored table reads only its footers.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(parts, *keys)
