import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from backbeat.llm import sequence_packing
from backbeat.llm.sequence_packing import RoomTree, best_fit, cut_documents, pack, sequences, text_parts, tokenizer_file

WORDS = ["one", " two", "\n", "  ", "three's", " é", "漢字", " 12", ".", "<|endoftext|>", "\t", " ", " a"]


def one_by_one(lengths, size):
    """Number of sequences when every piece goes to the tightest open one in turn."""
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            used += 1
            room = size
        else:
            room = rooms.pop(at)
        bisect.insort(rooms, room - length)
    return used


def assert_gapless(rows, size):
    """rows: (sequence, offset, length)."""
    groups = defaultdict(list)
    for sequence, offset, length in rows:
        groups[sequence].append((offset, length))
    for parts in groups.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(groups)


@pytest.mark.parametrize("size", [1, 7, 64, 1000])
def test_room_tree_finds_the_tightest(size):
    tree, rooms, chance = RoomTree(size), set(), random.Random(size)
    for _ in range(500):
        room = chance.randint(1, size)
        rooms.symmetric_difference_update({room})
        tree.mark(room, room in rooms)
        length = chance.randint(1, size)
        assert tree.tightest(length) == min((r for r in rooms if r >= length), default=None)


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_placing_one_by_one(seed):
    chance = random.Random(seed)
    size = chance.choice([5, 16, 100, 1024])
    lengths = [min(size, 1 + int(chance.expovariate(chance.choice([1, 3, 8]) / size))) for _ in range(3000)]
    counts = {length: lengths.count(length) for length in set(lengths)}
    sequence, offset = best_fit(counts, size).places(np.arange(len(lengths)))
    rows = list(zip(sequence.tolist(), offset.tolist(), sorted(lengths, reverse=True)))
    assert assert_gapless(rows, size) == one_by_one(lengths, size)


def test_ids_are_those_of_the_tokenizer_file():
    source = open(tokenizer_file(), encoding="utf-8").read()
    encoder, tokenizer = sequence_packing.TextEncoder(source), Tokenizer.from_str(source)
    chance = random.Random(4)
    letters = [*map(chr, range(0x250)), *map(chr, range(0x2000, 0x2070)), "\u3000", "\u0301", "½", "Ⅳ", "😀", *WORDS * 40]
    texts = ["".join(chance.choices(letters, k=chance.randint(0, 30))) for _ in range(5000)]
    for text in [*texts, " " * 1_500_000, "\n" * 1_500_000 + "a", "a" * 300_000]:
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_texts_are_encoded_as_a_whole():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chance = random.Random(3)
    for _ in range(200):
        text = "".join(chance.choices(WORDS, k=60))
        parts = list(text_parts(text, 20))
        assert "".join(parts) == text
        ids = [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_documents_come_back(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PART_CHARS", 50)
    chance = random.Random(5)
    texts = [None, "", " ", "same text", *("".join(chance.choices(WORDS, k=chance.randint(1, 90))) for _ in range(150))]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    rows += [(3, "same text", "x", 1), (None, "no id", None, None), (1000, "long " * 3000, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, length int").repartition(5)
    packed = pack(cut_documents(docs, tokenizer_file(), 64), 64)
    got = packed.collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = sorted(
        (str(r[0]), [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows
    )
    pieces = defaultdict(list)
    for r in got:
        assert len(r.token_ids) == 4 * r.length and r.length <= 64 and (r.piece == 0 or r.length == 64)
        pieces[str(r.doc_id)].append((r.piece, r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
    twice = pieces.pop("3")
    pieces["3"] = twice[:1]
    assert twice[0] == twice[1]
    found = []
    for doc_id, parts in pieces.items():
        ids = []
        for _, start, own in sorted(parts):
            assert start == len(ids)
            ids += own
        found.append((doc_id, ids))
    assert sorted([*found, ("3", twice[1][2])]) == expected

    many = assert_gapless([(r.sequence_id, r.offset, r.length) for r in got], 64)
    assert many == one_by_one([r.length for r in got], 64)
    whole = {r.sequence_id: bytes(r.token_ids) for r in sequences(packed).collect()}
    assert len(whole) == many
    for r in got:
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.token_ids)


def test_query_gives_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    ids = Tokenizer.from_file(tokenizer_file()).encode("a b", add_special_tokens=False).ids
    got = {r.doc_id: r.ids_crc32 for r in sequence_packing.run_sequence_packing(spark, str(tmp_path)).collect()}
    assert got == {i: zlib.crc32(np.array([*own, 2], "<u4").tobytes()) for i, own in ((1, ids), (2, []))}


def test_empty_table_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_documents(empty, tokenizer_file())).collect() == []
    for length in (0, 1025, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(length,)], "length long"))
