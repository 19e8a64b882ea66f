"""Suggested quality configs, one-sided bounds, and the audit of references between tables."""

import datetime as dt
import json

import pytest

from ledgerline.operators.quality import run_checks
from ledgerline.operators.suggestions import plain_text, suggest_checks
from ledgerline.plans import quality as Q
from ledgerline.plans import references as R
from ledgerline.sources.tables import SCHEMAS, Warehouse
from tests.oracle import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_checks_pass(spark, folder):
    wh = Warehouse(spark, data_dir(folder))
    rows = {(r.table, r.check_type, r.column): (r.min, r.max) for r in Q.dq_config_suggestions_job(spark, data_dir(folder)).collect()}
    config = json.loads("\n".join(r.value for r in spark.read.text(wh.output("dq_config_suggestions"), wholetext=True).collect()))
    checked = run_checks(config, wh.table).collect()
    assert len(checked) == len(rows) and {(r.table, r.check_type, r.column) for r in checked} == set(rows)
    assert [r for r in checked if r.passed is not True] == []
    for table in SCHEMAS:
        columns = SCHEMAS[table].names
        counts = ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL), (SELECT count(*) FROM (SELECT DISTINCT "{c}" FROM {table}))' for c in columns)
        n, *figures = duck_rows(data_dir(folder), f"SELECT count(*), {counts} FROM {table}")[1][0]
        for c, nulls, values in zip(columns, figures[::2], figures[1::2], strict=True):
            assert ((table, "null_check", c) in rows) == (nulls == 0) and ((table, "unique_check", c) in rows) == (values == n)
            assert rows[table, "cardinality_check", c] == (str(values), str(values))


def test_suggestions_for_odd_values(spark):
    # Made-up rows: a not-a-number, a day, an empty column and texts that differ by white space.
    rows = [(1.5, float("nan"), dt.date(2024, 1, 2), None, "a"), (-1e-7, 1.0, None, None, "a ")]
    tables = {"t": spark.createDataFrame(rows, "x double, y double, d date, e int, s string"), "none": spark.createDataFrame([], "x int")}
    config = suggest_checks(tables.get, list(tables))
    found = {(c["type"], c.get("column")): (c.get("min"), c.get("max")) for c in config["tables"][0]["checks"]}
    assert len(config["tables"]) == 1 and found["cardinality_check", "s"] == (2, 2) and found["cardinality_check", "e"] == (1, 1)
    ranges = {c: bounds for (kind, c), bounds in found.items() if kind == "min_max_check"}
    assert ranges == {"x": ("-0.0000001", "1.5"), "d": ("2024-01-02", "2024-01-02")}
    assert run_checks(config, tables.get).where("passed").count() == len(found)
    texts = [("1.500000", "decimal"), ("0E-10", "decimal"), ("100", "long"), ("1.0E20", "double"), ("-0.0", "double")]
    assert [plain_text(*t) for t in texts] == ["1.5", "0", "100", "100000000000000000000", "0"]


def test_missing_bounds_are_open(spark):
    table = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    bounds = [{"min": 2}, {"max": 2}, {"min": 3}, {"max": 3}, {}]
    checks = [{"type": kind, "column": "x", **b} for kind in ("min_max_check", "cardinality_check") for b in bounds]
    found = run_checks({"tables": [{"table_name": "t", "checks": checks}]}, lambda _: table).collect()
    assert [r.passed for r in found] == [False, False, False, False, True, True, False, True, True, True]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reference_audit_matches_reference_sql(spark, folder):
    assert assert_same_rows(R.foreign_key_audit_job(spark, data_dir(folder)), data_dir(folder), R.FOREIGN_KEY_AUDIT_SQL) == len(R.REFERENCES)


def test_reference_audit_of_small_tables(spark):
    # Made-up keys: text that differs by case, a repeated parent and a table without rows.
    tables = {
        "p": spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "id string"),
        "c": spark.createDataFrame([("a",), ("A",), ("A",), (None,)], "p string"),
        "none": spark.createDataFrame([], "p string"),
    }
    found = R.foreign_key_audit(tables.get, [("c", "p", "p"), ("none", "p", "p"), ("none", "p", "none")]).collect()
    assert sorted(tuple(r)[2:] for r in found) == [("none", 0, 0, 0, 0, 0), ("p", 0, 0, 0, 0, 3), ("p", 4, 1, 2, 1, 2)]
