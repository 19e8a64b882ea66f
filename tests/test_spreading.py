"""Steps that hold a partition's keys in memory get partitions of bounded size."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.spreading import spread_rows
from ledgerline.plans import history, reconcile
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same_rows, data_dir


def test_more_rows_take_more_partitions(spark):
    for n in (0, 10_000, 40_000):
        spread = spread_rows(spark.range(n), "id", rows=1000)
        sizes = [r[0] for r in spread.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert sum(sizes) == n and max(sizes, default=0) < 1300


JOBS = [
    (history, history.account_feature_history_job, history.ACCOUNT_FEATURE_HISTORY_SQL),
    (reconcile, reconcile.month_close_restatement_job, reconcile.MONTH_CLOSE_RESTATEMENT_SQL),
    (reconcile, reconcile.document_balance_check_job, reconcile.DOCUMENT_BALANCE_CHECK_SQL),
]


@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j[1].__name__ for j in JOBS])
def test_job_groups_few_legs_at_a_time(spark, monkeypatch, module, job, sql):
    tables, largest = data_dir("sf0.01"), []

    def spread(df, *keys):
        found = spread_rows(df, *keys, rows=1000)
        largest.append(found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return found

    monkeypatch.setattr(module, "spread_rows", spread)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0
    assert len(largest) == 1 and largest[0] < read_table(spark, tables, "ledger_txn").count() / 10
