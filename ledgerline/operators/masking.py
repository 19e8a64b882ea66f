"""Keyed replacements for identifying values: equal values stay equal, different ones different.

Without the secret, a replacement tells nothing about its original. The secret stands in the
query plans, so plan texts and event logs of a masking job are as confidential as the originals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW = 0xFFFFFFFF


def masked_number(value: Column, secret: str) -> Column:
    """Another whole number of 64 bits for each one.

    Four rounds of a Feistel network: the halves of a number are mixed in turn with a keyed
    digest of each other. That can be undone with the secret, so no two numbers can meet.
    """
    value = value.cast("long")
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(_LOW))
    for turn in range(4):
        digest = F.sha2(F.concat(F.lit(f"{secret}/{turn}/"), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def masked_digits(text: Column, secret: str, kept: int = 0) -> Column:
    """The first ``kept`` characters of ``text``, then 32 digits drawn from a keyed digest of all of it."""
    digits = F.translate(_digest(text, secret), "abcdef", "012345")
    return F.concat(F.left(text, F.lit(kept)), digits) if kept else digits


def masked_word(text: Column, secret: str) -> Column:
    """A capitalised word of 32 letters from a keyed digest of ``text``."""
    return F.initcap(F.translate(_digest(text, secret), "0123456789", "ghijklmnop"))


def _digest(text: Column, secret: str) -> Column:
    return F.left(F.sha2(F.concat(F.lit(f"{secret}/text/"), text), 256), F.lit(32))


def masked_dates(df: DataFrame, column: str, secret: str) -> DataFrame:
    """``df`` with another date for each date of ``column``, from ten years before the earliest on.

    The days of that span are put in a secret order, in which each is replaced by the next. The
    list has one row per day of the calendar between both ends, whatever the size of ``df``.
    """
    first, last = df.agg(F.min(column), F.max(column)).first()
    if first is None:
        return df
    days = df.sparkSession.range(1).select(F.sequence(F.date_sub(F.lit(first), 3650), F.lit(last)).alias("days"))
    digest = F.transform("days", lambda day: F.struct(F.sha2(F.concat(F.lit(f"{secret}/day/"), day.cast("string")), 256).alias("at"), day.alias("day")))
    order = days.select(F.array_sort(digest)["day"].alias("days"))
    following = F.concat(F.slice("days", 2, F.size("days")), F.slice("days", 1, 1))
    pairs = order.select(F.inline(F.arrays_zip(F.col("days").alias("_day"), following.alias("_next"))))
    joined = df.join(F.broadcast(pairs.toDF("_day", "_next")), F.col(column) == F.col("_day"), "left")
    return joined.select(*[F.col("_next").alias(c) if c == column else F.col(c) for c in df.columns])
