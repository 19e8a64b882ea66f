"""Storing a micro-batch of ledger legs for the feature table."""

from ledgerline.sources.tables import read_table
from ledgerline.streaming.ledger import FeatureRefresher
from tests.oracle import data_dir


def test_batch_is_stored_by_month_however_it_was_cut(spark, tmp_path):
    ledger, accounts, agreements, contractors = (
        read_table(spark, data_dir("sf0.001"), t) for t in ("ledger_txn", "bank_accounts", "agreements", "contractors")
    )
    refresher = FeatureRefresher(str(tmp_path), "features_of_cut_batches", accounts, agreements, contractors)
    refresher(ledger.repartition(8), 0)
    months = ledger.select("transaction_month").distinct().count()
    assert len(list((tmp_path / "history").rglob("*.parquet"))) == months
    assert spark.read.parquet(refresher.history_path).count() == ledger.count()
    assert not refresher.table(spark).isEmpty()
    spark.sql("DROP TABLE features_of_cut_batches")
