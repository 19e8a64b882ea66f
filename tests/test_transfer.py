"""Transfer jobs: catalog reads, CSV round trips, typed inserts, staged copies and batches."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerline.plans import transfer as TR
from ledgerline.sources.files import export_csv, read_csv
from ledgerline.sources.tables import CLIENT_PAYMENTS, Warehouse
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (TR.catalog_table_read_job, TR.CATALOG_TABLE_READ_SQL),
    (TR.csv_export_job, TR.CSV_EXPORT_SQL),
    (TR.csv_typed_read_job, TR.CSV_TYPED_READ_SQL),
    (TR.typed_insert_by_position_job, TR.TYPED_INSERT_BY_POSITION_SQL),
    (TR.table_transfer_csv_job, TR.TABLE_TRANSFER_CSV_SQL),
    (TR.append_batches_job, TR.APPEND_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up payment types that stress the text format.
    kinds = ["a;b", 'say "hi"', "two\nlines", "", None, "007", "  padded  "]
    rows = [(i, 300000000000 + i, Decimal("12.50"), dt.date(2024, 1, 1), k) for i, k in enumerate(kinds)]
    df = spark.createDataFrame(rows, CLIENT_PAYMENTS)
    path = str(tmp_path / "export")
    export_csv(df, path)
    export_csv(df, path, mode="overwrite")
    back = read_csv(spark, path, CLIENT_PAYMENTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_keeps_an_existing_path_unless_told_to_replace(spark, tmp_path):
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([(1, 300000000001, Decimal("1.00"), dt.date(2024, 1, 1), "DEBIT")], CLIENT_PAYMENTS)
    path = str(tmp_path / "export")
    export_csv(df, path)
    with pytest.raises(AnalysisException):
        export_csv(df, path)
    assert read_csv(spark, path, CLIENT_PAYMENTS).count() == 1


def test_csv_read_fails_on_values_that_do_not_fit(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text("transaction_id;account_id;amount;transaction_date;transaction_type\nx;1;1.00;2024-01-01;DEBIT\n")
    with pytest.raises(Exception):
        read_csv(spark, str(path), CLIENT_PAYMENTS).collect()


def test_typed_insert_appends_on_rerun(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    src = wh.table("client_payments")
    db = f"{wh.database}_typed"
    first = TR.typed_insert_by_position(spark, db, "twice", TR.PAYMENT_COLUMNS_DDL, src, wh.output("catalog", f"{db}.db")).count()
    second = TR.typed_insert_by_position(spark, db, "twice", TR.PAYMENT_COLUMNS_DDL, src).count()
    assert second == 2 * first == 2 * src.count()


def test_transfer_rerun_appends_again(spark):
    tables = data_dir("sf0.001")
    wh = Warehouse(spark, tables)
    n = wh.table("client_payments").count()
    before = spark.table(f"{wh.database}_target.client_payments").count() if spark.catalog.tableExists(f"{wh.database}_target.client_payments") else 0
    assert TR.table_transfer_csv_job(spark, tables).first().rows_loaded == n
    assert TR.table_transfer_csv_job(spark, tables).first().rows_loaded == n
    assert spark.table(f"{wh.database}_target.client_payments").count() == before + 2 * n


def test_csv_keeps_text_that_looks_like_null(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])
    rows = [(1, None), (2, ""), (3, "\\N"), (4, "\\\\N"), (5, "N"), (6, "\\"), (7, ' "q";\n ')]
    path = str(tmp_path / "nulls")
    export_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(tuple(r) for r in read_csv(spark, path, schema).collect()) == rows


@pytest.mark.parametrize("text,ok", [("1.00", True), ("-1.5", True), ("2.5000", True), ("1.005", False), ("1O", False)])
def test_csv_decimals_must_fit_their_scale(spark, tmp_path, text, ok):
    (tmp_path / "amounts.csv").write_text(f"amount\n{text}\n")
    rows = read_csv(spark, str(tmp_path), T.StructType([T.StructField("amount", T.DecimalType(18, 2))]))
    if ok:
        assert float(rows.first()[0]) == float(text)
    else:
        with pytest.raises(Exception):
            rows.collect()
