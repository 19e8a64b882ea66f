"""Stored month summaries against exact figures, and how few files lookups open after clustering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.clustering import cluster_by_two_keys
from ledgerline.plans.summaries import month_summaries, span_figures, stored_month_summaries_job
from ledgerline.sources.tables import LEDGER_TXN
from tests.oracle import data_dir, duck_rows

EXACT_SPANS_SQL = """
WITH legs AS (SELECT date_trunc('month', transaction_date) AS month, * FROM ledger_txn),
spans AS (SELECT DISTINCT month AS last FROM legs)
SELECT strftime(last, '%Y-%m') AS last_month, count(*) AS legs, count(DISTINCT account_id_int) AS active_accounts,
       quantile_disc(transaction_amount, 0.5) AS p50, quantile_disc(transaction_amount, 0.9) AS p90,
       quantile_disc(transaction_amount, 0.99) AS p99
FROM spans JOIN legs ON month <= last AND month > last - INTERVAL 12 MONTH
GROUP BY last
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spans_from_stored_summaries_are_close_to_exact(spark, folder):
    tables = data_dir(folder)
    got = {r[0]: r[1:] for r in stored_month_summaries_job(spark, tables).collect()}
    exact = {r[0]: r[1:] for r in duck_rows(tables, EXACT_SPANS_SQL)[1]}
    assert got.keys() == exact.keys()
    for month, (legs, *figures) in exact.items():
        assert got[month][0] == legs
        assert list(got[month][1:]) == pytest.approx([float(x) for x in figures], rel=0.04)


def test_spans_with_gaps_signs_and_without_amounts(spark):
    # Made-up amounts: a month with a gap before it, negative and zero amounts, and only NULLs.
    rows = [(1, dt.date(2023, 1, 31), -5.0), (1, dt.date(2023, 3, 1), 0.0), (2, dt.date(2023, 3, 2), 7.0), (3, dt.date(2023, 9, 1), None)]
    ledger = spark.createDataFrame(rows, "account_id_int long, transaction_date date, transaction_amount double")
    got = {r[0]: r for r in span_figures(month_summaries(ledger), 3, (0.3, 0.5, 0.9)).collect()}
    assert {m: (r.legs, round(r.active_accounts)) for m, r in got.items()} == {"2023-01": (1, 1), "2023-03": (3, 2), "2023-09": (1, 1)}
    assert list(got["2023-03"][3:]) == pytest.approx([-5, 0, 7], rel=0.02)
    assert list(got["2023-09"][3:]) == [None, None, None]


def opened_share(table, column):
    """Mean share of all rows that lie in files whose range of ``column`` holds a value of it."""
    files = table.groupBy("data_file").agg(F.min(column), F.max(column), F.count("*")).collect()
    values = [r[0] for r in table.select(column).distinct().collect()]
    return sum(n for v in values for _, low, high, n in files if low <= v <= high) / len(values) / sum(f[3] for f in files)


def test_hot_number_is_spread_and_empty_tables_are_written(spark, tmp_path):
    # Made-up rows: a third of them have the same number.
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, 500, id % 1000) as number", "date_add(date'2020-01-01', int(id * 7 % 1200)) as day")
    written = cluster_by_two_keys(rows, "number", "day", str(tmp_path / "hot")).cache()
    assert max(r[1] for r in written.groupBy("data_file").count().collect()) < 1_500
    assert opened_share(written, "number") < 0.3 and opened_share(written, "day") < 0.3
    empty = spark.createDataFrame([], LEDGER_TXN)
    assert cluster_by_two_keys(empty, "account_id_int", "transaction_date", str(tmp_path / "none")).isEmpty()
