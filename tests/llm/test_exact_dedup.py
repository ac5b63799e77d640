import hashlib
import re
from collections import defaultdict

from backbeat.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, n int"


def expected(rows):
    groups = defaultdict(list)
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    for (doc_id, *_), text in zip(rows, norm, strict=True):
        groups[text].append(doc_id)
    return sorted(
        (r[0], min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for r, t in zip(rows, norm, strict=True)
    )


def result(spark, rows):
    return exact_dedup.mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()


def test_matches_plain_grouping_with_hot_text(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT_ONE_IN", 8)
    monkeypatch.setattr(exact_dedup, "COUNTERS", 32)
    rows = [(i, "the same\t text" if i % 3 else f"text {i // 6}", "x", 1) for i in range(400)]
    rows += [(1000, None, "x", 1), (1001, "", None, None), (1002, " ", "y", 2), (1003, "É\u00a0 é" * 5000, "", 0)]
    got = result(spark, rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_rows_keep_one_and_null_ids_come_last(spark):
    got = result(spark, [(5, "a", "", 0), (5, "a", "", 0), (None, "a", "", 0), (None, "b", "", 0)])
    assert sum(r.kept for r in got if r.text_sha256 == hashlib.sha256(b"a").hexdigest()) == 1
    assert [r.keep_id for r in got if r.doc_id is not None] == [5, 5]
    assert [r.kept for r in got if r.text_sha256 == hashlib.sha256(b"b").hexdigest()] == [True]


def test_empty_table(spark):
    assert result(spark, []) == []
