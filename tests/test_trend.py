"""Quality figures at many dates against one separate measurement per date."""

import datetime as dt

import pytest

from ledgerline.plans import trend as T
from ledgerline.sources.tables import Warehouse
from tests.oracle import data_dir, duck_rows

MEASURES = {
    "not_null": "count(*) FILTER (WHERE {c} IS NULL)",
    "cardinality": "count(DISTINCT {c}) + coalesce(max(({c} IS NULL)::INT), 0)",
    "empty_check": "count(*)",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trend_equals_separate_measurements(spark, folder):
    job = lambda: sorted(tuple(r) for r in T.dq_report_trend_job(spark, data_dir(folder)).collect())
    found = job()
    dates = sorted({r[0] for r in found})
    assert dates[0] == dt.date(2021, 2, 1) and len(found) == len(dates) * len(T.LEDGER_RULES)
    figures = {r[:3]: r[3:] for r in found}
    for at in (0, 1, len(dates) // 2, len(dates) - 1):
        measures = ", ".join(MEASURES[rule].format(c=column) for rule, column in T.LEDGER_RULES)
        sql = f"SELECT {measures} FROM ledger_txn WHERE loaded_at < TIMESTAMPTZ '{dates[at]} 00:00:00+00'"
        values = duck_rows(data_dir(folder), sql)[1][0]
        for key, value in zip(T.LEDGER_RULES, values, strict=True):
            now, before = figures[dates[at], *key]
            assert now == value and before == (figures[dates[at - 1], *key][0] if at else None)
    history = spark.table(f"{Warehouse(spark, data_dir(folder)).database}.dq_trend_history")
    rows = history.count()
    assert job() == found and history.sparkSession.table(f"{Warehouse(spark, data_dir(folder)).database}.dq_trend_history").count() == rows + len(found)


def test_trend_of_chosen_dates(spark):
    # Made-up rows: a value that comes back, a NULL value, and a load just before midnight.
    rows = [("2024-01-31 23:59:59", 1), ("2024-02-01 00:00:00", 1), ("2024-02-10 00:00:00", None), ("2024-04-01 00:00:00", 2)]
    table = spark.createDataFrame([(dt.datetime.fromisoformat(t), v) for t, v in rows], "loaded_at timestamp, v int")
    rules = [("cardinality", "v"), ("not_null", "v"), ("empty_check", "*")]
    dates = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    found = T.measured_at_dates(T.loaded_by_day(table, rules), rules, dates).collect()
    by_rule = {r[0]: [x.value for x in sorted(found) if x.rule_type == r[0]] for r in rules}
    assert by_rule == {"cardinality": [0, 1, 2, 2], "not_null": [0, 0, 1, 1], "empty_check": [0, 1, 3, 3]}
    assert T.month_starts(dt.date(2023, 11, 5), dt.date(2024, 1, 1)) == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    with pytest.raises(ValueError):
        T.loaded_by_day(table, [("min_max", "v")])
