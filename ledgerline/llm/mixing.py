"""Mixing sources to target weights with a temperature.

Raising every source's share of the tokens to a power between 0 and 1 moves the mix from
natural (1) toward uniform (0). The power is found by bisection: the lowest one that keeps
the repetition of small sources within a limit, or the highest one that reaches an entropy.
Each source is then read in passes. A pass goes through the source's blocks in an order of
its own, and the last one stops where the source's budget of tokens is used up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored

#: Passes through the smallest source at most, where the largest is read once.
MOST_PASSES = 3.0
#: The same for a mix of a given entropy, which may need more.
ENTROPY_PASSES = 100.0
BLOCKS = 64
_STEPS = 60


def bisect(good: Callable[[float], bool], toward: float) -> float:
    """Power between 0 and 1 closest to ``toward`` (0 or 1) that is ``good``.

    What holds for a power must hold for all farther from ``toward``.
    """
    if good(toward):
        return toward
    bad, right = toward, 1.0 - toward
    for _ in range(_STEPS):
        middle = (bad + right) / 2
        bad, right = (bad, middle) if good(middle) else (middle, right)
    return right


def find_power(tokens: np.ndarray, sources: np.ndarray, most_passes: float | None, least_entropy: float | None) -> float:
    """Exponent for a mix in which ``sources[i]`` sources have ``tokens[i]`` tokens each."""
    share = np.log(tokens) - np.log(tokens.max())

    def entropy(power: float) -> float:
        weight = np.exp(power * share)
        every = (weight * sources).sum()
        return float(np.log2(every) - (sources * weight * power * share).sum() / every / np.log(2))

    repeats = 0.0 if most_passes is None else bisect(lambda power: float(np.exp(-(1 - power) * share.min())) <= most_passes, toward=0.0)
    if least_entropy is None:
        return repeats
    return max(repeats, bisect(lambda power: entropy(power) >= least_entropy, toward=1.0))


def mix_sources(documents: DataFrame, most_passes: float | None = None, least_entropy: float | None = None, budget: float | None = None, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their weights.

    ``most_passes`` limits how often the smallest source is read (3 times, or 100 if an entropy is
    given). The mix is as even as that allows, or with ``least_entropy`` (bits) as near to the
    natural one as this entropy, or the most that can be had, allows. ``budget`` is the number of tokens of the mix. By
    default it is as large as it takes to read the largest source once, so every document
    comes at least once. A smaller budget takes a part of each source's last pass.

    All columns come back with ``pass`` (from 0) and ``place`` (0 to 1), which replace columns
    of those names. Sorted by ``place``, every stretch of the output has about the target
    weights. Tokens are words. Null is a source like others. Sources without any word have no
    weight and are passed through once. Rows may repeat.
    """
    if most_passes is None:
        most_passes = MOST_PASSES if least_entropy is None else ENTROPY_PASSES
    folder = new_folder(documents.sparkSession, "mixing")
    identity = F.xxhash64(F.col("doc_id"), F.octet_length("text"))
    # All columns travel in one, so that none can clash with those of the plan.
    row = F.struct(*[F.col(f"`{c}`") for c in documents.drop("pass", "place").columns]).alias("row")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    keyed = documents.select(row, "source", words.alias("mix_words"), identity.alias("mix_id"))
    keyed = keyed.withColumn("mix_block", F.pmod(F.xxhash64("mix_id", F.lit(seed)), F.lit(BLOCKS)).cast("int"))
    by_block = stored(keyed.groupBy("source", "mix_block").agg(F.sum("mix_words").alias("words")), f"{folder}/blocks")
    by_source = by_block.groupBy("source").agg(F.sum("words").alias("tokens"))
    # Sources of nearly equal size count alike here, so that any number of them fits.
    sizes = by_source.where("tokens > 0").groupBy(F.round(F.ln("tokens"), 3)).agg(F.avg("tokens"), F.count("*")).collect()
    if not sizes:
        return documents.drop("pass", "place").withColumns({"pass": F.lit(0), "place": F.lit(0.0)})
    tokens, sources = np.array([r[1] for r in sizes], float), np.array([r[2] for r in sizes], float)
    power = find_power(tokens, sources, most_passes, least_entropy)
    largest = by_source.agg(F.max("tokens")).first()[0]
    weights = float((sources * (tokens / largest) ** power).sum())
    scale = 1.0 if budget is None else budget / (largest * weights)
    passes = F.when(F.col("tokens") > 0, scale * F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - power))).otherwise(1.0)
    planned = by_source.withColumn("passes", F.round(passes, 9))
    planned = planned.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))))
    same = F.col("s.source").eqNullSafe(F.col("b.source"))
    order = Window.partitionBy("b.source", "pass").orderBy(F.xxhash64("b.source", "pass", "mix_block", F.lit(seed)), "mix_block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least(F.col("passes") - F.col("pass"), F.lit(1.0)) * F.col("tokens")
    taken = F.when(F.col("passes") - F.col("pass") >= 1, 1.0).when(F.col("words") > 0, (wanted - before) / F.col("words")).otherwise(0.0)
    place = (F.col("pass") + (F.row_number().over(order) - 1) / BLOCKS) / F.greatest(F.col("passes"), F.lit(1.0))
    plan = planned.alias("s").join(by_block.alias("b"), same).select(
        F.col("b.source").alias("mix_source"), F.col("mix_block").alias("mix_of"), "pass", taken.alias("taken"), place.alias("place"), "passes"
    )
    plan = stored(plan.where("taken > 0"), f"{folder}/plan")
    drawn = F.pmod(F.xxhash64("mix_id", "pass", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    mixed = keyed.join(plan, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_block") == F.col("mix_of"))).where(drawn < F.col("taken"))
    spread = F.least(F.col("place") + drawn / BLOCKS / F.greatest("passes", F.lit(1.0)), F.lit(1.0))
    return mixed.select("row.*", "pass", spread.alias("place"))
