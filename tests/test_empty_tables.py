"""Jobs that take their period from a table, over a warehouse in which nothing was booked yet."""

import pytest

from ledgerline.plans import ledger, references
from ledgerline.sources.tables import SCHEMAS, Warehouse
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def unused_warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unused"))
    wh = Warehouse(spark, data_dir("sf0.001"))
    for name in SCHEMAS:
        table = wh.table(name)
        (table.limit(0) if name in ("ledger_txn", "payment_docs") else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_accounts_without_legs_stay(spark, unused_warehouse):
    for job in (ledger.account_statement_job, ledger.bulk_account_statements_job, ledger.idle_accounts_in_period_job):
        assert job(spark, unused_warehouse).count() > 0, job.__name__
    audit = references.foreign_key_audit_job(spark, unused_warehouse)
    assert audit.count() == len(references.REFERENCES) and audit.where("child_rows = 0").count() == 4
