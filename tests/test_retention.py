"""Cohorts against their reference statement, and lost customers against what followed."""

import datetime as dt

import pytest

from ledgerline.plans import retention as T
from ledgerline.sources.tables import Warehouse
from tests.oracle import assert_same_rows, data_dir

PURCHASE = "transaction_id long, customer_id string, store_id string, amount double, date string"


def scores(spark, purchases, folder, **settings):
    found = T.churn_probability(purchases, f"{folder}/stage", **settings).collect()
    assert len({r.customer_id for r in found}) == len(found)
    return {r.customer_id: r.churn_probability for r in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_match_reference_sql(spark, folder):
    found = T.retention_cohorts_job(spark, data_dir(folder))
    assert assert_same_rows(found, data_dir(folder), T.RETENTION_COHORTS_SQL) > 100
    rows = found.where("months_since = 0").collect()
    assert all(r.retention == 1 and r.active == r.customers for r in rows)
    buyers = T.purchase_days(Warehouse(spark, data_dir(folder)).table("retail_purchases")).select("customer_id").distinct()
    assert sum(r.customers for r in rows) == buyers.count()


def test_cohorts_fill_months_without_purchases(spark):
    # Made-up purchases: one customer comes back, one does not, and some rows lack a part.
    rows = [("a", "2023-11-30"), ("a", "2024-02-01"), ("a", "2024-02-09"), ("b", "2023-11-02"), (None, "2025-01-01"), ("c", "2025-02-30"), ("d", None)]
    purchases = spark.createDataFrame([(k, c, None, None, d) for k, (c, d) in enumerate(rows)], PURCHASE)
    found = sorted(tuple(r) for r in T.retention_cohorts(purchases.union(purchases)).collect())
    assert found == [("2023-11", 0, 2, 2, 1.0), ("2023-11", 1, 2, 0, 0.0), ("2023-11", 2, 2, 0, 0.0), ("2023-11", 3, 2, 1, 0.5)]
    assert T.retention_cohorts(purchases.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_customers_are_told_from_those_who_stay(spark, folder, tmp_path):
    purchases = Warehouse(spark, data_dir(folder)).table("retail_purchases")
    found = scores(spark, purchases, tmp_path)
    cutoff = dt.date.fromisoformat(T.CHURN_CUTOFF)
    later = T.purchase_days(purchases).where(f"day >= '{cutoff}' AND day < '{cutoff + dt.timedelta(T.HORIZON_DAYS)}'")
    stayed = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    lost, kept = ([p for c, p in found.items() if (c in stayed) is there] for there in (False, True))
    share = len(lost) / len(found)
    pairs = sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))
    error = (sum((1 - p) ** 2 for p in lost) + sum(p**2 for p in kept)) / len(found)
    assert len(found) > 800 and pairs > 0.76 and error < 0.75 * share * (1 - share)


def test_later_purchases_change_no_chance(spark, tmp_path):
    purchases = Warehouse(spark, data_dir("sf0.001")).table("retail_purchases")
    before = scores(spark, purchases, tmp_path)
    earlier = purchases.where(f"date < '{T.CHURN_CUTOFF}'")
    # Made-up purchases on and after the cutoff, one of them by a new customer.
    more = [(-1, next(iter(before)), None, 1.0, T.CHURN_CUTOFF), (-2, "new", None, 1.0, "2024-05-01"), (-3, "lost", None, 1.0, "2023-02-31")]
    changed = earlier.union(earlier).union(spark.createDataFrame(more, PURCHASE))
    assert scores(spark, changed, tmp_path) == before


def test_chances_with_little_to_learn_from(spark, tmp_path):
    # Made-up purchases: nobody was there a horizon earlier; then all who were there stayed.
    recent = spark.createDataFrame([(1, "a", None, 1.0, "2023-11-01"), (2, "b", None, -1.0, "2023-11-30")], PURCHASE)
    assert scores(spark, recent, tmp_path) == {"a": 0.5, "b": 0.5}
    found = scores(spark, recent, tmp_path, horizon_days=10)
    assert set(found) == {"a", "b"} and all(0 <= p <= 1 for p in found.values())
    assert scores(spark, recent.where("false"), tmp_path) == {}
