import random

import numpy as np
import pyarrow as pa
import pytest

from backbeat.llm import fuzzy_lines as f
from backbeat.llm.arrays import text_bytes


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)]


def result(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, at string")
    return [(r.doc_id, r.text, r.n_chars) for r in f.drop_repeated_lines(table).collect()]


def test_one_occurrence_of_each_repeated_line_stays(spark):
    line, other = " ".join(words(1, 60)), " ".join(words(2, 12))
    own = {i: " ".join(words(100 + i, 30)) for i in range(40)}
    rows = [(i, f"{own[i]}\n{line if i % 2 else line.upper() + '!'}\nshort one\n", 7, "x") for i in range(40)]
    rows += [(50, other, 7, "x"), (51, other, 7, "x"), (52, None, 0, None), (53, "", 0, "x"), (54, "\n\n", 2, "x")]
    got = {r[0]: r[1:] for r in result(spark, rows)}
    assert got[0] == (rows[0][1], 7)
    for i in range(1, 40):
        text = own[i]
        assert got[i] == (text, len(text))
    assert (got[50], got[51]) == ((other, 7), ("", 0))
    assert (got[52], got[53], got[54]) == ((None, 0), ("", 0), ("\n\n", 2))


def test_similar_lines_go_and_different_ones_stay(spark):
    rows, edited = [], 0
    for i in range(60):
        base = words(1000 + i, 70)
        rows.append((2 * i, " ".join(base), 0, "x"))
        rows.append((2 * i + 1, " ".join([*base[:-1], base[-1] + "s"]), 0, "x"))
    got = {r[0]: r[1] for r in result(spark, rows)}
    assert all(got[2 * i] == rows[2 * i][1] for i in range(60))
    edited = sum(got[2 * i + 1] != rows[2 * i + 1][1] for i in range(60))
    assert edited > 40


def arrays(texts):
    return text_bytes(pa.array(texts, pa.string()))


def test_simhash_is_the_majority_of_each_bit():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 262, dtype=np.uint64)
    first, count = np.array([0, 255, 256]), np.array([255, 1, 6], np.uint64)
    for got, start, n in zip(f._majority(hashes, first, count), first, count):
        own = [int(h) for h in hashes[start : start + int(n)]]
        assert int(got) == sum(1 << k for k in range(56) if sum(h >> k & 1 for h in own) * 2 > len(own))


def test_passages_put_together_are_the_text():
    texts = ["a" * 1999 + "\n\nb\r\n" + "é " * 400, "", "x\n", None, "\n", "y" * 341, "z" * 511 + "\n" + "w" * 510, ""]
    data, ends = arrays(texts)
    cuts, before = f.split(data, ends)
    for i, text in enumerate(texts):
        pieces = [data[cuts[j] : cuts[j + 1]].tobytes().decode() for j in range(before[i], before[i + 1])]
        assert "".join(pieces) == (text or "")
        assert all(0 < len(p.encode()) <= 514 and "\n" not in p[:-1] for p in pieces)


def test_hashes_depend_on_words_and_their_order_alone():
    texts = ["", "one two three four five", "x\n ONE, two;three  four five!\n", None, "two one three four five", "a b"]
    found = f.hashed_passages(*arrays(texts))
    assert list(zip(found["text"].tolist(), found["at"].tolist())) == [(1, 0), (2, 0), (2, 1), (4, 0), (5, 0)]
    assert found["long"].tolist() == [True, False, True, True, False]
    one, short, same, other, shorter = found["passage"]
    assert one == same and len({one, short, other, shorter}) == 4
    assert len(f.hashed_passages(*arrays([None, "", "..."]))["passage"]) == 0
    assert len(f.hashed_passages(*arrays([None]))["passage"]) == 0


def test_repeated_rows_and_empty_table(spark):
    line = " ".join(words(9, 20))
    got = result(spark, [(1, line, 0, "x"), (1, line, 0, "x"), (None, line, 0, "x")])
    assert sorted(str(r[1]) for r in got) == ["", line, line]
    assert result(spark, []) == []


def test_a_passage_repeated_at_another_place_of_a_long_line_goes(spark):
    rows, passages = [], []
    for i in range(30):
        passages.append(words(3000 + i, 80))
        for side in range(2):
            before, after = words(4000 + 2 * i + side, 90 + 7 * side), words(5000 + 2 * i + side, 60)
            rows.append((2 * i + side, " ".join([*before, *passages[i], *after]) + "\nlast line", 0, "x"))
    got = {r[0]: r[1] for r in result(spark, rows)}
    for i, passage in enumerate(passages):
        assert got[2 * i].startswith(rows[2 * i][1].split("\n")[0])
        runs = {" ".join(passage[k : k + 50]) for k in range(31)}
        assert not any(run in got[2 * i + 1] for run in runs)
        own = rows[2 * i + 1][1].split("\n")[0].split()
        assert got[2 * i + 1].startswith(" ".join(own[:90])) and " ".join(own[-60:]) in got[2 * i + 1]


def test_a_line_that_loses_its_end_keeps_its_line_break():
    assert f._joined([b"one ", b"two\n", b"three\n"], [True, False, True]) == "one \nthree"
    assert f._joined([b"one\n", b"two\n", b"three"], [True, False, True]) == "one\nthree"


def test_short_lines_go_when_equal_and_stay_when_only_similar(spark):
    rows = [(i, f"{' '.join(words(7000 + i, 20))}\nAll rights reserved\nPage {10 + i}", 0, "x") for i in range(5)]
    got = {r[0]: r[1] for r in result(spark, rows)}
    assert got[0] == rows[0][1]
    assert all(got[i] == rows[i][1].replace("All rights reserved\n", "") for i in range(1, 5))


def lines_without_spaces():
    # Random characters, made up for the test: Chinese, Japanese and Thai.
    rng = random.Random(5)
    scripts = ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E))
    return ["".join(chr(rng.randrange(*script)) for _ in range(120)) for script in scripts for _ in range(2)]


def test_equal_lines_without_spaces_go(spark):
    lines = lines_without_spaces()
    got = {r[0]: r[1] for r in result(spark, [(i, line, 0, "x") for i, line in enumerate(lines * 2)])}
    assert [got[i] for i in range(12)] == lines + [""] * 6


def test_similar_lines_without_spaces_have_similar_simhashes():
    lines = lines_without_spaces()
    found = f.hashed_passages(*arrays(lines + [line[:-1] for line in lines]))
    def apart(i, j):
        return sum((int(found[half][i]) ^ int(found[half][j])).bit_count() for half in ("one", "two"))

    assert all(apart(i, i + 6) < 15 for i in range(6))
    assert all(apart(i, i + 1) > 30 for i in range(5))


def test_words_without_spaces_are_hashed_by_character():
    data, ends = arrays(["ab 中文字 c", "中文"])
    starts, stops = f._words(data, ends)
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, stops)]
    assert found == ["ab", "中文", "文字", "字", "c", "中文", "文"]


def test_columns_named_like_helpers_stay(spark):
    line = "a line that stands in two documents and goes from one"
    names = ["_doc", "doc", "gone", "_gone", "places"]
    docs = spark.createDataFrame([(n, line, *names) for n in (1, 2)], ["doc_id", "text", *names])
    found = sorted(map(tuple, f.drop_repeated_lines(docs).collect()))
    assert found == [(1, line, *names), (2, "", *names)]


@pytest.mark.parametrize("change", ["replaced", "inserted", "left out"])
def test_lines_that_differ_in_one_word_are_found_at_any_length(spark, change):
    rows, chance, expected = [], random.Random(8), 0
    for i in range(400):
        base = words(9000 + i, chance.randint(6, 60))
        own, at = list(base), chance.randrange(len(base))
        if change == "inserted":
            own.insert(at, words(20_000 + i, 1)[0])
        else:
            own[at : at + 1] = words(20_000 + i, 1) if change == "replaced" else []
        rows += [(2 * i, " ".join(base), 0, "x"), (2 * i + 1, " ".join(own), 0, "x")]
    got = {r[0]: r[1] for r in result(spark, rows)}
    similar = [i for i in range(400) if edit_similarity(rows[2 * i][1], rows[2 * i + 1][1]) >= 0.8]
    assert len(similar) > 350 and all(got[2 * i] == rows[2 * i][1] for i in range(400))
    assert sum(got[2 * i + 1] != rows[2 * i + 1][1] for i in similar) >= 0.95 * len(similar)
    assert all(got[2 * i + 1] == rows[2 * i + 1][1] for i in range(400) if i not in similar)


@pytest.mark.parametrize("together", [7, 1_000])
def test_all_similar_lines_go_where_many_begin_alike(spark, monkeypatch, together):
    monkeypatch.setattr(f, "PASSAGES_PER_TASK", together)
    # Misspelt on purpose: the last letter of every word after the common beginning.
    rows, beginning = [], words(30_000, 10)
    for i in range(60):
        own = [word + "abc" for word in words(31_000 + i, 10)]
        rows.append((2 * i, " ".join([*beginning, *own]), 0, "x"))
        rows.append((2 * i + 1, " ".join([*beginning, *(word[:-1] + "z" for word in own)]), 0, "x"))
    got = {r[0]: r[1] for r in result(spark, rows)}
    for i in range(60):
        assert edit_similarity(rows[2 * i][1], rows[2 * i + 1][1]) >= 0.8
        assert got[2 * i + 1] == ""
    lines = [row[1] for row in rows]
    alone = [i for i in range(0, 120, 2) if all(edit_similarity(lines[i], lines[j]) < 0.8 for j in range(i))]
    assert len(alone) > 30 and all(got[i] == lines[i] for i in alone)


def test_lines_of_large_groups_go_as_those_of_small_ones(spark, monkeypatch):
    monkeypatch.setattr(f, "LARGE_GROUP", 4)
    common, similar, rare = (words(40_000 + i, 20) for i in range(3))
    lines = [f"{' '.join(common)}\n{' '.join([*similar[:-1], words(41_000 + i, 1)[0]])}" for i in range(12)]
    rows = [(i, line + (f"\n{' '.join(rare)}" if i in (3, 8) else ""), 0, "x") for i, line in enumerate(lines)]
    got = {r[0]: r[1] for r in result(spark, rows)}
    assert got == {0: rows[0][1], **dict.fromkeys(range(1, 12), ""), 3: " ".join(rare)}


def edit_similarity(one, other):
    """By the table of all prefixes."""
    last = np.arange(len(other) + 1)
    for n, letter in enumerate(one, 1):
        row = np.minimum(last[1:] + 1, last[:-1] + [letter != o for o in other])
        row = np.append(n, row)
        last = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return 1 - last[-1] / max(len(one), len(other))
