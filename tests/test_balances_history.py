"""Balances over a period, features at earlier dates and version comparison against their
reference statements, and their laws on small tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators.versions import compare_versions
from ledgerline.plans import balances, history, retail
from ledgerline.plans.ledger import recent_window
from ledgerline.sources.tables import LEDGER_TXN, read_table
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (balances.average_account_balances_job, balances.AVERAGE_ACCOUNT_BALANCES_SQL),
    (history.account_feature_history_job, history.ACCOUNT_FEATURE_HISTORY_SQL),
    (retail.table_version_comparison_job, retail.TABLE_VERSION_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_balances_of_hand_worked_accounts(spark):
    # Made-up ledger: leg 1 delivered twice, leg 4 after the period, leg 5 without an amount.
    rows = [
        (1, 10, dt.date(2022, 12, 30), D(30), -1),
        (1, 10, dt.date(2022, 12, 30), D(30), -1),
        (2, 10, dt.date(2023, 1, 3), D(50), 1),
        (3, 11, dt.date(2023, 1, 10), D(10), 1),
        (4, 12, dt.date(2023, 1, 11), D(10), 1),
        (5, 13, dt.date(2021, 1, 1), None, 1),
    ]
    ledger = spark.createDataFrame(
        [(*r, f"{r[2]:%Y-%m}") for r in rows],
        "transaction_id_int long, account_id_int long, transaction_date date, transaction_amount decimal(25,6), "
        "transaction_sign int, transaction_month string",
    )
    got = balances.average_account_balances(ledger, dt.date(2023, 1, 1), dt.date(2023, 1, 10)).collect()
    assert {r[0]: (r[1], float(r[2]), r[3]) for r in got} == {10: (10.0, -30.0, 2), 11: (1.0, 0.0, 0), 13: (0.0, 0.0, 0)}


def test_last_snapshot_has_the_current_features(spark):
    ledger = read_table(spark, data_dir("sf0.01"), "ledger_txn")
    snapshots = history.account_feature_history(ledger).cache()
    last = snapshots.agg({"snapshot_date": "max"}).first()[0]
    current = recent_window(ledger).groupBy("account_id_int").count()
    assert snapshots.where(snapshots.snapshot_date == last).select("account_id_int", "tx_count").exceptAll(current).isEmpty()
    assert snapshots.where(snapshots.snapshot_date == last).count() == current.count()
    assert history.account_feature_history(spark.createDataFrame([], LEDGER_TXN)).isEmpty()


def test_versions_differ_in_rows_and_columns(spark):
    columns = "id long, b string, a double"
    nan = float("nan")
    old = spark.createDataFrame([(1, "x", nan), (2, "x", None), (2, "x", None), (3, "x ", 1.0), (4, None, 1.0), (5, "x", 1.0)], columns)
    new = spark.createDataFrame([(1, "x", nan), (2, "x", None), (3, "x", 2.0), (4, "", 1.0), (6, "x", 1.0), (None, "x", 1.0)], columns)
    want = {2: (2, 1, []), 3: (1, 1, ["a", "b"]), 4: (1, 1, ["b"]), 5: (1, 0, []), 6: (0, 1, []), None: (0, 1, [])}
    assert {r[0]: tuple(r[1:]) for r in compare_versions(old, new, "id").collect()} == want
    swapped = {r[0]: tuple(r[1:]) for r in compare_versions(new, old.select("a", "id", "b"), "id").collect()}
    assert swapped == {k: (n, o, c) for k, (o, n, c) in want.items()}
    assert compare_versions(old, old, "id").isEmpty()
