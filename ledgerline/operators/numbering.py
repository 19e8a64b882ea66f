"""Global row numbering that does not funnel the data through one task.

``row_number()`` over a window without ``PARTITION BY`` moves every row into a single
partition. ``number_globally`` cuts the full sort order into ranges instead, one per task:

1. Rows are range-partitioned on all sort keys and sorted within their partition. A heavy
   value of the first key is cut by the keys after it.
2. Rows are written to the shared folder with their partition and their place in it, so
   that both stay the same whatever is recomputed later.
3. The number of rows in the partitions before is added. That table has one row per
   partition, so it is safe to broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import job_dir

_PLACE_BITS = 33  # monotonically_increasing_id() has the partition above these


def number_globally(
    df: DataFrame,
    primary: str,
    secondary: str,
    tiebreak: Sequence[str] = (),
    out: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``out`` = 1..n over ``df`` ordered by primary, secondary, *tiebreak ascending.

    NULL sorts first in every key. The result is a bigint. ``partitions`` defaults to the
    session's number of shuffle partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in (primary, secondary, *tiebreak)]
    count = [] if partitions is None else [partitions]
    ordered = df.repartitionByRange(*count, *order).sortWithinPartitions(*order)
    path = job_dir(df.sparkSession, "numbering", uuid.uuid4().hex)
    ordered.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_id", _PLACE_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = offsets.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    numbered = placed.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(out, (F.col("_offset") + place + 1).cast("bigint")).drop("_range", "_id", "_offset")
