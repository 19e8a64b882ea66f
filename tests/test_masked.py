"""The masked copy: same load per customer, no original value left, equal values still equal."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.masking import masked_number
from ledgerline.plans import masked
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same_rows, data_dir

SECRET = "made up for the test"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_has_the_load_of_the_originals(spark, folder):
    tables = data_dir(folder)
    assert assert_same_rows(masked.masked_warehouse_copy_job(spark, tables), tables, masked.CUSTOMER_LOAD_SQL) > 0


@pytest.mark.parametrize("name", masked.TABLES)
def test_replacements_are_one_to_one_and_new(spark, name):
    table = read_table(spark, data_dir("odd"), name)
    copy = masked.masked_table(table, name, SECRET).cache()
    assert copy.schema.simpleString() == table.schema.simpleString() and copy.count() == table.count()
    for column in table.columns:
        old, new = (df.groupBy(column).count().cache() for df in (table, copy))
        if masked.ID_COLUMN.fullmatch(column) or column.endswith("_nbr") or column in masked.NAME_COLUMNS.get(name, []):
            assert new.where(F.col(column).isNotNull()).join(old, column).isEmpty(), column
        elif column != "birth_date":
            assert new.exceptAll(old).isEmpty(), column
        # As many values, each as often as its original, and as many NULLs.
        sizes = [sorted((r[0] is None, r[1]) for r in df.collect()) for df in (old, new)]
        assert sizes[0] == sizes[1], column


def test_every_date_moves_and_account_numbers_keep_their_start(spark):
    people = spark.sql("select id as contractor_id_int, date_add(date'1950-01-01', int(id)) as birth_date from range(5000)")
    moved = masked.masked_dates(people, "birth_date", SECRET).join(people.withColumnRenamed("birth_date", "old"), "contractor_id_int")
    assert moved.where("birth_date <=> old").isEmpty() and moved.select("birth_date").distinct().count() == 5000
    accounts = spark.sql("select 1L as account_id_int, '40817810' as account_nbr")
    assert masked.masked_table(accounts, "bank_accounts", SECRET).first().account_nbr.startswith("40817")


def test_numbers_depend_on_the_secret_and_cover_the_whole_range(spark):
    ids = spark.sql("select explode(array(0L, 1L, -1L, 9223372036854775807L, -9223372036854775808L, null)) as id")
    one, other = ([r[0] for r in ids.select(masked_number(F.col("id"), s)).collect()] for s in ("a", "b"))
    assert one[-1] is None and len(set(one + other)) == 11
