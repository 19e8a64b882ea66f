"""Money traces against a plain search from document to document."""

import datetime as dt
import random
from collections import deque

import pytest

from ledgerline.plans import tracing as T
from ledgerline.sources.tables import Warehouse
from tests.oracle import data_dir

SCHEMA = "document_id_int long, payer_contractor_id_int long, payee_contractor_id_int long, document_date date"


def searched(documents, hold_days):
    """Breadth-first search over single documents: id -> fewest steps."""
    by_payer = {}
    for row in documents:
        by_payer.setdefault(row[1], []).append(row)
    hops = {row[0]: 0 for row in documents if row[1] is None}
    waiting = deque(by_payer.get(None, []))
    while waiting:
        number, _, payee, day = waiting.popleft()
        for later in by_payer.get(payee, []) if payee is not None else []:
            if later[0] not in hops and 0 <= (later[3] - day).days <= hold_days:
                hops[later[0]] = hops[number] + 1
                waiting.append(later)
    return hops


def traced(spark, documents, hold_days):
    found = T.trace_payments(spark.createDataFrame(documents, SCHEMA), hold_days).collect()
    assert len({row.document_id_int for row in found}) == len(found)
    return {row.document_id_int: row.hops for row in found}


def test_trace_of_a_small_network(spark):
    day = dt.date(2024, 1, 31)
    # Made-up documents: a cycle within one day, a late payment, a lost payee and a bystander.
    documents = [
        (1, None, 10, day),
        (2, 10, 11, day),
        (3, 11, 10, day),
        (4, 11, 12, day + dt.timedelta(5)),
        (5, 12, 13, day + dt.timedelta(11)),
        (6, 10, None, day + dt.timedelta(1)),
        (7, 10, 14, day - dt.timedelta(1)),
        (8, 20, 10, day),
        (9, None, None, day),
    ]
    assert traced(spark, documents, 5) == {1: 0, 2: 1, 3: 2, 4: 2, 6: 1, 9: 0}
    assert traced(spark, documents, 6) == {1: 0, 2: 1, 3: 2, 4: 2, 5: 3, 6: 1, 9: 0}
    assert traced(spark, documents[1:2], 5) == {} and traced(spark, [], 5) == {}


def test_trace_equals_a_search_over_single_documents(spark):
    draw = random.Random(4)
    start = dt.date(2023, 1, 1)
    # Made-up documents among few customers, so that there are cycles and long chains.
    documents = [
        (k, draw.choice([*[None] * 2, *range(1, 16)]), draw.choice([None, *range(1, 16)]), start + dt.timedelta(draw.randint(0, 60)))
        for k in range(300)
    ]
    smaller = searched(documents, 8)
    assert max(smaller.values()) > 2
    for hold_days in (8, 400):
        assert traced(spark, documents, hold_days) == searched(documents, hold_days)
    assert set(smaller) <= set(searched(documents, 400))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trace_of_the_warehouse(spark, folder):
    wh = Warehouse(spark, data_dir(folder))
    bank_types = {r[0] for r in wh.table("contractor_types").where("name = 'BANK'").select("contractor_type_id_int").collect()}
    banks = {r.contractor_id_int for r in wh.table("contractors").collect() if r.contractor_type_id_int in bank_types}
    columns = ["document_id_int", "payer_contractor_id_int", "payee_contractor_id_int", "document_date"]
    documents = [tuple(r) for r in wh.table("payment_docs").select(*columns).collect() if r[1] not in banks and r[2] not in banks]
    found = T.unidentified_money_trace_job(spark, data_dir(folder))
    assert found.columns == [*columns, "hops"]
    expected = searched(documents, T.HOLD_DAYS)
    assert {r.document_id_int: r.hops for r in found.collect()} == expected and expected
