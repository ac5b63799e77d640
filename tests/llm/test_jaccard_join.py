import random
import re

import numpy as np

from backbeat.llm import jaccard_join as j
from tests.llm.helpers import components, lower_ascii


def brute(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        sets[doc_id] = {tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]
    found = components(sets, links)
    return sorted((d, len(sets[d]), found[d]) for d in sets), len(links)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghE É") for _ in range(rng.randrange(1, 7)))
    rows = []
    for size in [3, 6, 12, 20, 45, 90, 200, 400] * 4:
        base = [word() for _ in range(size)]
        for _ in range(rng.randrange(1, 8)):
            own = list(base)
            for _ in range(int(size * rng.choice([0, 0.01, 0.03, 0.05, 0.08]))):
                own[rng.randrange(len(own))] = word()
            rows.append(" ".join(own) if rng.random() < 0.7 else "\n\t".join(own).upper())
    rows += [None, "", " \n", "one", "ONE", "a b", "a b c d e f g h", "x " * 5000]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


def test_components_equal_brute_force(spark):
    for words, percent in ((4, 85), (5, 80)):
        rows = corpus(words)
        want, links = brute(rows, words, percent)
        assert links > 50
        got = j.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), j.Similarity(words, percent))
        assert sorted(map(tuple, got.collect())) == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "x"), (3, text, "x"), (2, text + " ", "y"), (None, text, "z"), (None, None, None)]
    got = j.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, class string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        ["(3, 3, 2)", "(3, 3, 2)", "(2, 3, 2)", "(None, 3, 2)", "(None, 0, None)"]
    )
    assert j.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_have_few_signatures_and_similar_ones_share_one():
    rng = np.random.default_rng(4)
    for similarity in (j.Similarity(4, 85), j.Similarity(5, 80)):
        for size in (165, 194, 230, 1000, 20_000):
            # two sets that are just similar enough
            apart = similarity.most_differences(size)
            shingles = rng.integers(0, 1 << 63, size + apart // 2, dtype=np.uint64)
            sets = [np.sort(shingles[:size]), np.sort(shingles[apart // 2 :])]
            keys, owners = j.signatures(np.concatenate(sets), np.array([0, size, 2 * size]), similarity)
            assert set(keys[owners == 0]) & set(keys[owners == 1])
            if size > 250:
                assert len(keys) <= 2 * 40
