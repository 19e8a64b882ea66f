"""Joins against a key set whose size is only known at run time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import job_dir


def filter_by_keys(facts: DataFrame, keys: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """Rows of ``facts`` whose ``key`` is (``keep``) or is not among ``keys``'s values.

    NULL matches NULL, so a NULL key is kept exactly when ``keys`` holds a NULL. The distinct
    keys are written to the shared folder and read back. Spark then knows their size and
    broadcasts them if they are small enough for its threshold.
    """
    path = job_dir(facts.sparkSession, "keys", uuid.uuid4().hex)
    keys.select(F.col(key).alias("_key")).distinct().write.parquet(path)
    side = facts.sparkSession.read.parquet(path)
    return facts.join(side, facts[key].eqNullSafe(side["_key"]), "left_semi" if keep else "left_anti")
