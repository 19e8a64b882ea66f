"""Period-end jobs against their reference statements, on the regular and the odd tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import portfolio as P
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (P.account_balance_as_of_job, P.ACCOUNT_BALANCE_AS_OF_SQL),
    (P.document_leg_gaps_job, P.DOCUMENT_LEG_GAPS_SQL),
    (P.agreement_portfolio_summary_job, P.AGREEMENT_PORTFOLIO_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_balance_counts_a_repeated_leg_once(spark):
    # Made-up ledger: leg 1 delivered twice, leg 3 after the date, account 12 idle.
    ledger = spark.createDataFrame(
        [
            (1, 10, dt.date(2023, 5, 1), "2023-05", D(100), 1),
            (1, 10, dt.date(2023, 5, 1), "2023-05", D(100), 1),
            (2, 10, dt.date(2023, 6, 1), "2023-06", D(30), -1),
            (3, 10, dt.date(2024, 1, 2), "2024-01", D(5), 1),
            (4, 11, dt.date(2023, 7, 1), "2023-07", None, 1),
        ],
        "transaction_id_int long, account_id_int long, transaction_date date, transaction_month string, "
        "transaction_amount decimal(25,6), transaction_sign int",
    )
    accounts = spark.createDataFrame(
        [
            (10, "A10", dt.date(2020, 1, 1), None),
            (11, "A11", dt.date(2020, 1, 1), dt.date(2023, 8, 1)),
            (12, "A12", dt.date(2020, 1, 1), None),
            (13, "A13", dt.date(2024, 2, 1), None),
        ],
        "account_id_int long, account_nbr string, start_date date, final_date date",
    )
    got = {r["account_id_int"]: r for r in P.account_balance_as_of(ledger, accounts, dt.date(2023, 12, 31)).collect()}
    assert set(got) == {10, 11, 12}
    assert (float(got[10]["balance"]), got[10]["legs"], got[10]["is_open"]) == (70.0, 2, True)
    assert (float(got[11]["balance"]), got[11]["legs"], got[11]["is_open"]) == (0.0, 1, False)
    assert (float(got[12]["balance"]), got[12]["legs"], got[12]["last_movement_date"]) == (0.0, 0, None)
