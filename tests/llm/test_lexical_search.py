import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from backbeat.llm import lexical_search
from backbeat.llm.lexical_search import ItemSearch, Vectors, search, search_bucket
from tests.llm.helpers import lower_ascii

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def ranked(docs, items, top=10):
    """Every document scored for every item, term by term."""
    words = [TERM.findall(lower_ascii(text)) for _, text in docs]
    counts = [Counter(w) for w in words]
    n = sum(1 for w in words if w)
    total = sum(map(len, words))
    df = Counter(term for c in counts for term in c)
    found = []
    for item_id, text in items:
        asked = TERM.findall(lower_ascii(text))
        scores = []
        for (doc_id, _), own, has in zip(docs, words, counts):
            m = 25 + 75 * len(own) * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * has[t] // (1000 * has[t] + 8 * m))
                for t in asked
                if has[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(found)


def corpus(seed, many):
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "漢字", "x-y", "A1", "don't"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(chance.choices(vocabulary, weights, k=int(chance.expovariate(1 / 40)))) for _ in range(many)]
    texts += [texts[0]] * (many // 3)  # a third are copies, with equal scores
    docs = [(i, text) for i, text in enumerate(texts)]
    chance.shuffle(docs)
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(1, 12)))) for i in range(12)]
    return docs, items


def rows(df):
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("small", [True, False])
def test_equals_scoring_everything(spark, monkeypatch, small):
    if small:
        for name, value in (("BUCKET", 7), ("ORDERED", 50), ("BLOCK_TERMS", 30), ("FIRST_SHARE", 0.2)):
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = corpus(small, 600)
    docs += [(5000, None), (5001, ""), (5002, "?! ..."), (5003, "w1 w299 " * 20000)]
    items += [(100, docs[3][1]), (101, None), (102, " - "), (103, "unheard of"), (104, "W1 w1 É"), (104, "W1 w1 É")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, terms string, item int")
    found = search(table.repartition(6), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == ranked(docs, items[:-1])


def test_repeated_documents_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (1, "c"), (3, "d")], "doc_id long, text string")
    found = search(docs, spark.createDataFrame([("q", "a")], "item_id string, text string"))
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 2), (2, 2), (3, None)]
    assert len({r.score for r in found.collect()}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(search(docs, items)) == []
    assert rows(search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0))) == []


def test_bounds_save_most_scores():
    """Short vectors and those without an item's heavy terms are never scored."""
    random = np.random.default_rng(1)
    many, width = 2000, 100
    length_order = np.sort(random.integers(1, 1000, many))[::-1]
    term = np.sort(random.integers(0, width, (many, 8)), axis=1)
    impact = np.repeat(length_order[:, None] * 100, 8, axis=1)
    length = np.sqrt((impact.astype(float) ** 2).sum(axis=1))
    vectors = Vectors(np.arange(many), length, np.arange(many + 1) * 8, term.ravel(), impact.ravel())
    item = ItemSearch(np.array([1, 2, 3]), np.array([9000, 3000, 100]), 0, 10)
    scored = sum(search_bucket(vectors, at, min(at + 100, many), [item], width) for at in range(0, many, 100))
    weight = np.zeros(width, np.int64)
    weight[item.term] = item.weight
    every = (weight[term] * impact).sum(axis=1)
    assert sorted(item.scores) == sorted(np.sort(every)[-10:])
    assert scored < np.count_nonzero(every) / 3
