"""Retail and reconciliation jobs against their reference statements, plus hand-worked cases."""

import pytest

from ledgerline.plans import reconcile as R
from ledgerline.plans import retail as S
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (S.purchases_dedup_job, S.PURCHASES_DEDUP_SQL),
    (S.customer_spend_job, S.CUSTOMER_SPEND_SQL),
    (S.loyalty_metrics_job, S.LOYALTY_METRICS_SQL),
    (S.churn_flags_job, S.CHURN_FLAGS_SQL),
    (S.churned_customers_job, S.CHURNED_CUSTOMERS_SQL),
    (S.repeat_purchase_rate_job, S.REPEAT_PURCHASE_RATE_SQL),
    (S.store_city_revenue_job, S.STORE_CITY_REVENUE_SQL),
    (S.customer_rfm_job, S.CUSTOMER_RFM_SQL),
    (S.segment_churn_rate_job, S.SEGMENT_CHURN_RATE_SQL),
    (R.ledger_orphan_legs_job, R.LEDGER_ORPHAN_LEGS_SQL),
    (R.document_balance_check_job, R.DOCUMENT_BALANCE_CHECK_SQL),
    (R.ledger_duplicate_deliveries_job, R.LEDGER_DUPLICATE_DELIVERIES_SQL),
    (R.late_arrival_report_job, R.LATE_ARRIVAL_REPORT_SQL),
    (R.month_close_restatement_job, R.MONTH_CLOSE_RESTATEMENT_SQL),
    (R.duplicate_contractor_persons_job, R.DUPLICATE_CONTRACTOR_PERSONS_SQL),
    (R.agreement_closure_status_job, R.AGREEMENT_CLOSURE_STATUS_SQL),
]


# The small tables hold no person registered twice.
MAY_BE_EMPTY = {R.duplicate_contractor_persons_job}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    n = assert_same_rows(job(spark, tables), tables, sql)
    assert n > 0 or job in MAY_BE_EMPTY


PURCHASE = "transaction_id long, customer_id string, store_id string, amount double, date string"


def test_spend_dedups_before_filling(spark):
    # Made-up purchases: a repeated delivery and a NULL amount next to a real zero.
    p = spark.createDataFrame(
        [(1, "c", "s", 10.0, "2024-01-01"), (1, "c", "s", 10.0, "2024-01-01"),
         (2, "c", "s", None, "2024-01-02"), (3, "c", "s", 0.0, "2024-01-03")], PURCHASE)
    shoppers = spark.createDataFrame([("c", "mass", "Omsk")], "customer_id string, segment string, city string")
    r = S.customer_spend(p, shoppers).collect()
    assert len(r) == 1
    assert (r[0].num_transactions, r[0].total_spent) == (3, 10.0)
    assert abs(r[0].avg_spent - 10 / 3) < 1e-12


def test_churn_flag_follows_next_later_purchase(spark):
    # Made-up purchases of two customers; cutoff 2023-12-01.
    p = spark.createDataFrame(
        [(1, "a", "s", 1.0, "2023-10-01"), (2, "a", "s", 1.0, "2023-11-01"), (3, "a", "s", 1.0, "2024-02-01"),
         (4, "b", "s", 1.0, "2023-01-01"), (5, "b", "s", 1.0, None), (6, "b", "s", 1.0, None)], PURCHASE)
    shoppers = spark.createDataFrame([], "customer_id string, segment string, city string")
    shops = spark.createDataFrame([], "store_id string, city string")
    flags = {r.transaction_id: (r.last_purchase, r.churn_flag) for r in S.churn_flags(p, shoppers, shops).collect()}
    assert flags[1] == ("2023-11-01", 1)
    assert flags[2] == ("2024-02-01", 0)
    assert flags[3] == (None, 0)
    assert flags[4] == (None, 0)
    assert flags[6] == ("2023-01-01", 1)
    assert flags[5] == (None, 0)
    churned = {r.customer_id: r.churned for r in S.churned_customers(p).collect()}
    assert churned == {"a": False, "b": True}


def test_person_key_ignores_case_padding_and_composition(spark):
    # Made-up customers: the same person typed three ways, and a different one.
    rows = [(1, "Müller", "Anna", None), (2, "  MÜLLER ", "anna", None),
            (3, "Muller", "Anna", None), (4, "Müller  ", "ANNA", "")]
    df = spark.createDataFrame(
        [(i, l, f, m, __import__("datetime").date(1990, 5, 1)) for i, l, f, m in rows],
        "contractor_id_int long, last_name string, first_name string, middle_name string, birth_date date")
    got = {r.contractor_id_int: r.group_size for r in R.duplicate_contractor_persons(df).collect()}
    assert got == {1: 3, 2: 3, 4: 3}


def test_key_filter_matches_null_keys(spark):
    from ledgerline.operators.joins import filter_by_keys

    # Made-up rows: NULL keys on both sides and repeated keys among the facts.
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "k long, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,), (4,)], "k long")
    kept = sorted(r["v"] for r in filter_by_keys(facts, keys, "k", True).collect())
    dropped = sorted(r["v"] for r in filter_by_keys(facts, keys, "k", False).collect())
    assert kept == ["a", "b", "d"]
    assert dropped == ["c", "e"]


def test_month_is_restated_by_late_legs_only(spark):
    # Made-up legs: in time on the last day, late, delivered again late, and late without a sign.
    rows = [(1, 7, "2024-01-31", 10, 1, "2024-02-02 23:59:59"), (2, 7, "2024-01-05", 4, -1, "2024-02-03 00:00:01"),
            (3, 7, "2024-01-05", 3, -1, "2024-01-06 00:00:00"), (3, 7, "2024-01-05", 3, -1, "2024-03-06 00:00:00"),
            (4, 7, "2024-01-09", 5, None, "2024-05-01 00:00:00"), (5, 8, "2024-01-09", 5, 1, "2024-01-10 00:00:00")]
    ledger = spark.createDataFrame(rows, "transaction_id_int long, account_id_int long, day string, amount int, transaction_sign int, at string").selectExpr(
        "*", "cast(day as date) transaction_date", "cast(amount as decimal(25,6)) transaction_amount", "cast(at as timestamp) loaded_at")
    assert [tuple(r) for r in R.month_close_restatement(ledger).collect()] == [(7, "2024-01", 10, 3, 10, 7, 2)]
    assert R.month_close_restatement(ledger, 100).count() == 0
