import base64
import hashlib

from backbeat.llm import warc_index as w


def test_round_trip_and_lookup(spark, scratch, monkeypatch):
    monkeypatch.setattr(w, "ARCHIVE_RECORDS", 7)
    rows = [(i, f"https://h{i % 5}.a.org/p{i}", f"<p>{i % 40} é\r\n\r\nWARC/1.1\r\n</p>" * (i % 3), "x") for i in range(60)]
    rows += [(90, None, None, "x"), (91, "http://b.org/a b\r\nX: y", "z" * 100_000, "x"), (5, rows[5][1], rows[5][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    w.write_archives(pages, scratch)
    w.build_index(spark, scratch)
    got = w.read_captures(spark, scratch).collect()
    first = {}
    for page_id, _, html, _ in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, _, html, _ in rows:
        data, leader = (html or "").encode(), first[html or ""]
        kind = ("response", None) if leader == page_id else ("revisit", str(leader))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((str(page_id), *kind, len(data), digest, b"" if kind[1] else data))
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    hits = w.find_captures(spark, scratch, [rows[7][1], rows[5][1], "http://none.org/"]).collect()
    assert sorted(r.page_id for r in hits) == ["5", "5", "7"]


def test_small_payloads_never_refer(spark, scratch):
    pages = spark.createDataFrame([(1, "a", ""), (2, "a", ""), (3, "b", "long"), (4, "b", "long")], "page_id int, url string, html string")
    w.write_archives(pages, scratch, least_payload=1)
    w.build_index(spark, scratch)
    kinds = {r.page_id: r.record_type for r in w.read_captures(spark, scratch).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_empty_table(spark, scratch):
    w.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    w.build_index(spark, scratch)
    assert w.read_captures(spark, scratch).collect() == []
