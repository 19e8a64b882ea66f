"""Drill-down, profiling, layout and sketch jobs."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import drill as D
from ledgerline.plans import explore as X
from ledgerline.sources.tables import Warehouse
from tests.oracle import data_dir


def test_drill_edge_cases(spark):
    # Made-up rows with a NULL key.
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), (None, 3)], "k string, v int")
    assert [r.v for r in D.drill_step(df, "k", ["a", "b"]).collect()] == [1]
    assert D.drill_step(df, "k", [], "include").count() == 0
    assert D.filter_values(df, "k", [], "exclude").count() == 4
    assert sorted(r.k for r in D.filter_values(df, "k", ["a"], "exclude").collect()) == ["b", "c"]
    nums = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert D.filter_values(nums, "x", "1.5").count() == 0
    assert [r.x for r in D.filter_values(nums, "x", "1", "exclude").collect()] == [2]
    with pytest.raises(ValueError):
        D.drill_step(df, "k", ["a"], "maybe")
    with pytest.raises(ValueError):
        D.drill_chain(df, [("k", ["a"]), ("k", ["b"])])


def test_chain_equals_repeated_steps(spark):
    payments = Warehouse(spark, data_dir("odd")).table("client_payments")
    chained = D.drill_chain(payments, X.CHAIN)
    stepped = payments
    for s in X.CHAIN:
        stepped = D.drill_step(stepped, s.column, s.values, s.mode)
    assert sorted(chained.collect(), key=repr) == sorted(stepped.collect(), key=repr)


def test_number_coercion_and_totals(spark):
    # Made-up text values: a number, junk, NaN and NULL.
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,)], "v string")
    assert D.column_totals(df, ["v", "absent"]).collect()[0].asDict() == {"v": 1.5}
    empty = spark.createDataFrame([(None,)], "v string")
    assert D.column_totals(empty, ["v"]).first().v == 0.0


def test_quarters_add_up_to_years(spark):
    tables = data_dir("odd")
    years = {r.year: r.amount for r in X.drill_down_yearly_totals_job(spark, tables).collect()}
    quarters = X.drill_down_quarterly_totals_job(spark, tables).groupBy("year").agg(F.sum("amount").alias("a"))
    for r in quarters.collect():
        assert math.isclose(r.a, years[r.year], rel_tol=1e-9)


def test_heavy_hitter_summary_bounded_per_task(spark):
    from ledgerline.operators.sketches import heavy_hitters
    # Made-up keys: one key holds a third of rows, the rest are all distinct.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("k"))
    got = {r.k: r.est_share for r in heavy_hitters(df.repartition(6), "k", 0.05, 0.01).collect()}
    assert set(got) == {7} and abs(got[7] - 1 / 3) <= 0.01


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_reduces_small_files(spark, tmp_path):
    from ledgerline.sources.files import compact_parquet, file_layout
    src, dst = str(tmp_path / "many"), str(tmp_path / "few")
    Warehouse(spark, data_dir("odd")).table("retail_purchases").repartition(12).write.parquet(src)
    out = compact_parquet(spark, src, dst)
    assert file_layout(spark, dst).first().data_files < file_layout(spark, src).first().data_files
    assert out.count() == spark.read.parquet(src).count()


def test_layout_counts_files_without_rows(spark, tmp_path):
    from ledgerline.sources.files import file_layout

    path = str(tmp_path / "empty")
    spark.range(0).coalesce(1).write.parquet(path)
    assert file_layout(spark, path).first()[:2] == (1, 0)


def test_compaction_keeps_the_rows_of_a_file_together(spark, tmp_path):
    from ledgerline.sources.files import compact_parquet

    src, dst = str(tmp_path / "many"), str(tmp_path / "few")
    spark.range(0, 8000, 1, 8).withColumn("part", F.spark_partition_id()).write.parquet(src)
    size = sum(f.stat().st_size for f in (tmp_path / "many").glob("*.parquet"))
    out = compact_parquet(spark, src, dst, target_file_bytes=-(-size // 2))
    files = out.groupBy("part").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    assert [tuple(r) for r in files.orderBy("part").collect()] == [(part, 1, 1000) for part in range(8)]
    assert len(list((tmp_path / "few").glob("*.parquet"))) == 2
