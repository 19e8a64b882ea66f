"""Approximate answers for very large tables: quantiles and heavy hitters.

* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per group,
  merged across tasks); the accuracy parameter bounds the rank error to 1/accuracy.
* Heavy hitters use Spark's ``approx_top_k`` (a frequent-items sketch per task, merged at the
  end). A sketch that tracks ``m`` items is off by at most about ``3.5 / m`` of the rows, so
  ``m = 8 / epsilon`` keeps estimates within half of ``epsilon``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 100_000,
) -> DataFrame:
    """Row count and estimated quantiles of ``value`` per ``group`` (NULL values skipped)."""
    probs = list(quantiles.values())
    est = F.percentile_approx(F.col(value).cast("double"), probs, accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count("*").alias("n"), est.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of the rows, with estimated shares.

    Guarantees: every key with share >= phi is reported, no key with share below
    phi - epsilon is, and each estimate is within epsilon of the true share. NULL keys count
    as rows but are not reported. One pass fills a sketch of bounded size per task, whatever
    the number of distinct keys.
    """
    tracked = math.ceil(8 / epsilon)
    # At most 1 / (phi - epsilon) keys can reach the bound; twice that leaves room for estimates.
    most = math.ceil(2 / (phi - epsilon)) + 1
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(tracked))
    found = df.agg(F.count("*").alias("_total"), sketch.alias("_top"))
    share = (F.col("_key.count") / F.col("_total")).cast("double")
    return (
        found.select("_total", F.explode("_top").alias("_key"))
        .where(F.col("_key.item").isNotNull() & (share >= phi - epsilon / 2))
        .select(F.col("_key.item").alias(key), share.alias("est_share"))
    )
