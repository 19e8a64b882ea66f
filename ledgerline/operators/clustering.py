"""Table layouts in which a lookup by either of two columns opens few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.files import write_parquet


def cluster_by_two_keys(
    df: DataFrame, number: str, day: str, path: str, files: int = 64, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` to at most ``files`` Parquet files, clustered by a number and a date column.

    The numbers are cut into about ``sqrt(files)`` slices with equally many rows. Rows are
    ordered by slice, and by date within it: forwards in one slice, backwards in the next.
    Files are equal stretches of this order. So one that lies across two slices still
    covers few dates. Returns the written rows with ``data_file``, the path of their file.

    A number with very many rows fills a slice of its own, which is spread over as many files
    as its rows need; rows that share number and date are spread at random. NULLs come first.
    """
    slices = max(1, math.isqrt(files))
    shares = [n / slices for n in range(1, slices)]
    bounds = (df.agg(F.percentile_approx(number, shares, 100 * slices)).first()[0] if shares else None) or []
    # A bound that comes up twice is a number with more rows than a slice: it is cut off on both sides.
    cuts = sorted(set(bounds) | {b - 1 for b in bounds if bounds.count(b) > 1})
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(number))) if cuts else F.lit(0)
    days = F.unix_date(day)
    order = [part, F.when(part % 2 == 0, days).otherwise(-days), F.xxhash64(*df.columns)]
    written = write_parquet(df.repartitionByRange(files, *order).sortWithinPartitions(number, day), path, mode=mode)
    return written.select("*", F.col("_metadata.file_path").alias("data_file"))
