"""Quality rules: reference statements on the tables and hand-worked edge cases."""

import datetime as dt
import uuid

import pytest

from ledgerline.operators import quality as Q
from ledgerline.plans import quality as P
from ledgerline.sources.tables import Warehouse
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (P.dq_suite_report_job, P.DQ_SUITE_REPORT_SQL),
    (P.dq_config_checks_job, P.DQ_CONFIG_CHECKS_SQL),
    (P.dq_table_gate_job, P.DQ_TABLE_GATE_SQL),
    (P.payments_quarantine_job, P.PAYMENTS_QUARANTINE_SQL),
    (P.contractor_profile_violations_job, P.CONTRACTOR_PROFILE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


RUN = dt.datetime(2025, 1, 1, 12, 0, 0)


def _report(spark, rows, rules):
    df = spark.createDataFrame([(x,) for x in rows], "x int")
    return {(r.rule_type, r.column): r.result for r in Q.measure_table(df, "t", rules, RUN).collect()}


def test_measuring_rules_on_hand_worked_input(spark):
    rules = [Q.Rule("not_null", "x"), Q.Rule("uniqueness", "x"), Q.Rule("cardinality", "x"),
             Q.Rule("min_max", "x"), Q.Rule("custom_expr", expression="x > 1"), Q.Rule("empty_check"),
             Q.Rule("not_null"), Q.Rule("mystery", "x")]
    got = _report(spark, [1, 1, 2, None, None], rules)
    assert got[("not_null", "x")] == "2 nulls"
    assert got[("uniqueness", "x")] == "3 / 5 unique"
    assert got[("cardinality", "x")] == "3 distinct"
    assert got[("min_max", "x")] == "min=1, max=2"
    assert got[("custom_expr", "x > 1")] == "2 violations"
    assert got[("empty_check", "*")] == "5 rows"
    assert got[("unknown", None)] == "not executed"
    assert got[("unknown", "x")] == "not executed"


def test_measuring_rules_on_empty_table(spark):
    got = _report(spark, [], [Q.Rule("min_max", "x"), Q.Rule("empty_check")])
    assert got == {("min_max", "x"): "min=null, max=null", ("empty_check", "*"): "0 rows"}


def test_both_config_spellings_parse_alike():
    a = Q.parse_config({"tables": [{"tableName": "t", "rules": [{"ruleType": "custom_expr", "expression": "x > 1"}]}]})
    b = Q.parse_config({"tables": [{"table_name": "t", "checks": [{"type": "custom_expr", "rule": "x > 1"}]}]})
    assert a == b


def test_suite_appends_to_history(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    first = P.dq_suite_report(wh).count()
    P.dq_suite_report(wh)
    history = spark.table(f"{wh.register()}.dq_report_history")
    assert history.count() >= 2 * first


def test_gate_fail_fast_stops_after_first_failing_table(spark):
    wh = Warehouse(spark, data_dir("odd"))
    config = {"tables": [
        {"table_name": "client_payments", "checks": [{"type": "custom_rule", "rule": "amount < 0", "enabled": True}]},
        {"table_name": "contractors", "checks": [{"type": "empty_check", "enabled": True}]},
    ]}
    rows = {r.table: (r.passed, r.failed_checks) for r in P.dq_table_gate(wh, config, fail_fast=True).collect()}
    assert rows == {"client_payments": (False, 1), "contractors": (None, None)}
    rows = {r.table: (r.passed, r.failed_checks) for r in P.dq_table_gate(wh, config).collect()}
    assert rows == {"client_payments": (False, 1), "contractors": (True, 0)}


def test_quarantine_and_clean_rows_partition_the_feed(spark):
    wh = Warehouse(spark, data_dir("odd"))
    quarantined = P.payments_quarantine_job(spark, data_dir("odd"))
    clean = spark.read.parquet(wh.output("payments_quarantine", "clean"))
    source = wh.table("client_payments")
    assert quarantined.count() + clean.count() == source.count()
    assert sorted(clean.unionByName(quarantined.drop("reasons")).collect(), key=repr) == sorted(source.collect(), key=repr)


def test_checks_on_an_empty_table(spark):
    from ledgerline.operators.quality import distinct_with_null

    empty = spark.createDataFrame([], "a int, b int")
    assert tuple(empty.agg(distinct_with_null("a"), distinct_with_null("a", "b")).first()) == (0, 0)


def test_history_outlives_the_catalog_that_wrote_it(spark, tmp_path):
    name, path = f"history_{uuid.uuid4().hex[:8]}", str(tmp_path / "history")
    report = spark.createDataFrame([("t", 1)], "name string, n int")
    Q.append_report(report, name, path)
    # Another application starts with a catalog that does not know the table.
    spark.sql(f"DROP TABLE {name}")
    Q.append_report(report, name, path)
    assert [tuple(r) for r in spark.table(name).collect()] == [("t", 1), ("t", 1)]
