"""Ledger jobs against their reference statements, on the regular and the odd tables."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_globally
from ledgerline.plans import ledger as L
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (L.transaction_type_counts_job, L.TRANSACTION_TYPE_COUNTS_SQL),
    (L.ledger_range_numbered_job, L.LEDGER_RANGE_NUMBERED_SQL),
    (L.documents_numbered_by_payee_job, L.DOCUMENTS_NUMBERED_BY_PAYEE_SQL),
    (L.account_prefix_activity_job, L.ACCOUNT_PREFIX_ACTIVITY_SQL),
    (L.account_statement_job, L.ACCOUNT_STATEMENT_SQL),
    (L.bulk_account_statements_job, L.BULK_ACCOUNT_STATEMENTS_SQL),
    (L.account_features_job, L.ACCOUNT_FEATURES_SQL),
    (L.latest_transaction_per_account_job, L.LATEST_TRANSACTION_PER_ACCOUNT_SQL),
    (L.ledger_global_stats_job, L.LEDGER_GLOBAL_STATS_SQL),
    (L.parquet_day_scan_job, L.PARQUET_DAY_SCAN_SQL),
    (L.account_amount_sum_job, L.ACCOUNT_AMOUNT_SUM_SQL),
    (L.monthly_account_turnover_job, L.MONTHLY_ACCOUNT_TURNOVER_SQL),
    (L.running_account_balance_job, L.RUNNING_ACCOUNT_BALANCE_SQL),
    (L.contractor_net_position_job, L.CONTRACTOR_NET_POSITION_SQL),
    (L.counterparty_flows_job, L.COUNTERPARTY_FLOWS_SQL),
    (L.daily_ledger_totals_job, L.DAILY_LEDGER_TOTALS_SQL),
    (L.account_type_monthly_turnover_job, L.ACCOUNT_TYPE_MONTHLY_TURNOVER_SQL),
    (L.idle_accounts_in_period_job, L.IDLE_ACCOUNTS_IN_PERIOD_SQL),
    (L.hot_accounts_top_k_job, L.HOT_ACCOUNTS_TOP_K_SQL),
    (L.preview_rows_job, L.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    n = assert_same_rows(job(spark, tables), tables, sql)
    assert n > 0


@pytest.mark.parametrize("partitions", [200, 40, 5])
def test_distributed_numbering_equals_single_window(spark, partitions):
    ledger = spark.read.parquet(data_dir("odd") + "/ledger_txn.parquet")
    plain = L.ledger_range_numbered(ledger, dt.date(2021, 1, 1), dt.date(2024, 12, 31), partitions=1)
    split = L.ledger_range_numbered(
        ledger, dt.date(2021, 1, 1), dt.date(2024, 12, 31), partitions=partitions
    )
    key = ["row_num", "transaction_id_int"]
    assert sorted(plain.select(*key).collect()) == sorted(split.select(*key).collect())
    n = split.count()
    stats = split.agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")).first()
    assert tuple(stats) == (1, n, n)


def test_numbering_splits_a_heavy_null_key(spark):
    # Made-up rows: one NULL key holds most rows, the rest are spread out.
    rows = [(None, i) for i in range(500)] + [(k % 7, 1000 + k) for k in range(300)]
    df = spark.createDataFrame(rows, "p long, s long")
    got = number_globally(df, "p", "s", partitions=16).orderBy("row_num").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [(r.p, r.s) for r in got] == expected
    assert [r.row_num for r in got] == list(range(1, 801))


def test_numbering_over_hundreds_of_ranges(spark):
    # Made-up rows: 3,000 rows over 1,200 keys with NULLs and a few repeated keys,
    # cut into ranges of about 10 rows.
    rows = [((k * 7919) % 1200 if k % 97 else None, k) for k in range(3000)] + [(5, -k) for k in range(60)]
    df = spark.createDataFrame(rows, "p long, s long")
    got = number_globally(df, "p", "s", partitions=200).orderBy("row_num").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [(r.p, r.s) for r in got] == expected
    assert [r.row_num for r in got] == list(range(1, len(rows) + 1))


def test_statement_keeps_idle_accounts(spark):
    # Made-up warehouse: one customer, two accounts, only one with a leg in range.
    contractors = spark.createDataFrame(
        [(1, "Ivanov", "Ivan", "I", dt.date(1980, 1, 1), 7)],
        "contractor_id_int long, last_name string, first_name string, middle_name string, birth_date date, contractor_type_id_int long",
    )
    ctypes = spark.createDataFrame([(7, "INDIVIDUAL")], "contractor_type_id_int long, name string")
    agreements = spark.createDataFrame(
        [(10, 1, "AG-1", dt.date(2020, 1, 1), None, None)],
        "agreement_id_int long, contractor_id_int long, agreement_nbr string, start_date date, planned_final_date date, fact_final_date date",
    )
    accounts = spark.createDataFrame(
        [(100, 10, "40817", 3), (101, 10, "40818", 3)],
        "account_id_int long, agreement_id_int long, account_nbr string, account_type_id_int long",
    )
    atypes = spark.createDataFrame([(3, "CURRENT_RUB")], "account_type_id_int long, name string")
    ledger = spark.createDataFrame(
        [(100, dt.date(2024, 3, 1), "2024-03", D(10), 1), (100, dt.date(2024, 3, 2), "2024-03", D(4), -1),
         (100, dt.date(2023, 3, 2), "2023-03", D(99), 1)],
        "account_id_int long, transaction_date date, transaction_month string, transaction_amount decimal(25,6), transaction_sign int",
    )
    out = L.account_statement(
        contractors, ctypes, agreements, accounts, atypes, ledger,
        last_name="Ivanov", first_name="Ivan", middle_name="I", birth_date="1980-01-01",
        acctp_name="CURRENT", document_start_date="2024-01-01", tx_start="2024-01-01", tx_end="2024-12-31",
    )
    rows = {r.account_nbr: (r.result_amount, r.income_amount, r.expense_amount) for r in out.collect()}
    assert rows["40817"] == (6, 10, 4)
    assert rows["40818"] == (None, 0, 0)


def test_features_window_and_nulls(spark):
    # Made-up legs: a +10 leg inside the window, one far outside.
    ledger = spark.createDataFrame(
        [(1, dt.date(2024, 4, 1), "2024-04", D(10), 1), (1, dt.date(2023, 1, 1), "2023-01", D(5), 1)],
        "account_id_int long, transaction_date date, transaction_month string, transaction_amount decimal(25,6), transaction_sign int",
    )
    empty = spark.createDataFrame([], "account_id_int long, agreement_id_int long, account_nbr string, account_type_id_int long")
    agr = spark.createDataFrame([], "agreement_id_int long, contractor_id_int long")
    con = spark.createDataFrame([], "contractor_id_int long, last_name string, first_name string, middle_name string, birth_date date")
    r = L.account_features(ledger, empty, agr, con).collect()
    assert len(r) == 1 and r[0].balance == 10 and r[0].total_income == 10 and r[0].total_expense is None


@pytest.mark.parametrize("chunk", [1, 3, 10**9])
def test_prefix_activity_numbers_each_account_once_per_leg(spark, chunk):
    ledger = spark.read.parquet(data_dir("odd") + "/ledger_txn.parquet")
    accounts = spark.read.parquet(data_dir("odd") + "/bank_accounts.parquet")
    nbr = accounts.where(F.col("account_nbr").isNotNull()).orderBy("account_id_int").first()["account_nbr"]
    got = L.account_prefix_activity(ledger, accounts, nbr, chunk=chunk)
    legs = (
        ledger.join(accounts.where(F.substring("account_nbr", 1, 5) == nbr[:5]), "account_id_int", "left_semi")
        .groupBy("account_id_int")
        .count()
        .collect()
    )
    expected = sorted((r["account_id_int"], n) for r in legs for n in range(1, r["count"] + 1))
    assert sorted((r["account_id_int"], r["row_n"]) for r in got.collect()) == expected
    assert expected
