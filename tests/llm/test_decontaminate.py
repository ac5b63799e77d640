import random
import re

from backbeat.llm import decontaminate as d
from tests.llm.helpers import lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute(text, items):
    words = re.findall(WORD, lower_ascii(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(WORD, lower_ascii(item))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1 if own else 0):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at + 1, at + size + 1))
                found.add(str(item_id))
    return len(words), sorted(hit), sorted(found)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["a", "an", "the", "of", "É", "é9", "stone", "Rivers", "moun-tain"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 30]))) for i in range(12)] + [(90, None), (91, "--"), (10, text(12))]
    docs = [(i, text(200) + ".\n" + (rng.choice(items)[1] or "").upper() if i % 2 else text(90)) for i in range(1, 12, 2)]
    docs += [(50, None), (51, ""), (52, items[2][1]), (52, "other"), (None, items[3][1] * 40)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    want = sorted((str(i), *map(str, brute(t, items))) for i, t in docs)
    for limit in (400_000, 20):
        monkeypatch.setattr(d, "MAX_BROADCAST_WINDOWS", limit)
        got = d.find_contamination(table, bench).collect()
        assert sorted((str(r.doc_id), str(r.n_words), str(sorted(r.hit)), str(r["items"])) for r in got) == want


def test_removal_of_documents_and_passages(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"Start here, {passage.upper()}! End.", "x"), (2, "clean text", "y"), (3, None, "z")],
        "doc_id long, text string, item_id string",
    )
    bench = spark.createDataFrame([(0, passage)], "item_id long, text string")
    assert sorted(r.doc_id for r in d.drop_contaminated(docs, bench).collect()) == [2, 3]
    cut = {r.doc_id: r.text for r in d.remove_passages(docs, bench).collect()}
    assert cut == {1: "Start here! End.", 2: "clean text", 3: None}


def test_columns_named_like_helpers_stay(spark):
    passage = "one two three four five six seven eight nine ten"
    names = ["bad", "key", "hit", "pieces", "_key"]
    docs = spark.createDataFrame([(1, passage, *names), (2, "clean", *names)], ["doc_id", "text", *names])
    bench = spark.createDataFrame([(0, passage)], "item_id long, text string")
    assert [tuple(r) for r in d.drop_contaminated(docs, bench).collect()] == [(2, "clean", *names)]
    assert sorted(map(tuple, d.remove_passages(docs, bench).collect())) == [(1, "", *names), (2, "clean", *names)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.find_contamination(none, bench).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.hit) for r in d.find_contamination(one, bench).collect()] == [(2, [])]
