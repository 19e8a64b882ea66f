import base64
import hashlib
import random

from ledgerline.llm.captures import archive_and_read, url_key


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.captures.BLOCK_LINES", 7)
    monkeypatch.setattr("ledgerline.llm.captures.SHARD_CAPTURES", 100)
    draw = random.Random(8)
    rows = [(k, f"http://{draw.choice(['www.', ''])}site{k % 9}.example.com/p {draw.randrange(40)}?q=[1]#x", f"<p>É {draw.randrange(300)}\r\n\r\n</p>") for k in range(600)]
    rows += [(1000, None, None), (1001, "::", ""), (1002, "http://a\nb", "<b>" * 300_000), (None, "http://x.example.org", "same"), (1003, "http://x.example.org", "same")]
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], "page_id long, url string, html string, first_id int, key string")
    found = {r.page_id: r for r in archive_and_read(table).collect()}
    largest = {}
    for number, _, html in rows:
        largest[html or ""] = max(number if number is not None else -1, largest.get(html or "", -1))
    assert len(found) == len(rows)
    for number, _, html in rows:
        payload, row = (html or "").encode(), found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if number is None or largest[html or ""] == number:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", largest[html or ""], None)


def test_url_keys():
    assert url_key("http://User@WWW.Example.com:80/A?b#c") == "com,example,www)/A?b"
    assert url_key("https://example.com:8080") == "com,example:8080)/"
    assert url_key(None) == ")/"


def test_empty_table_and_repeated_rows(spark):
    schema = "page_id long, url string, html string"
    assert archive_and_read(spark.createDataFrame([], schema)).count() == 0
    assert archive_and_read(spark.createDataFrame([(1, "a", "b"), (1, "a", "b")], schema)).count() == 2


def test_ids_that_repeat_with_other_contents(spark):
    pages = spark.createDataFrame([(1, "x", "A"), (1, "x", "B"), (9, "x", "A")], "page_id long, url string, html string")
    found = sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"")) for r in archive_and_read(pages).collect())
    assert found == [(1, "response", 0, b"B"), (1, "revisit", 9, b""), (9, "response", 0, b"A")]
