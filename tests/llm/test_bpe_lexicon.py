import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from backbeat.llm import bpe_lexicon as b


@pytest.fixture(scope="module")
def vocabulary():
    with open(b.tokenizer_file(), encoding="utf-8") as file:
        return b.Vocabulary(file.read())


TEXTS = [
    None,
    "",
    " \n",
    "Hello, World! it's 2024 you'll",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ΣΑΣ é ﬁ ½ ² ª",
    "a" * 3001 + " " + "ab" * 777 + "hahahaha" * 99,
    "日本語 текст \U0001f600\U0001f468‍\U0001f469 \u0085 x\x1cy\x00z  ",
    "start<|endoftext|>End <|startoftext|><|endoftext |>",
    "'S 'T don'T 're!!!???...",
    "\xad soft\xadhyphen ̈́ ẞ",
]


def test_ids_and_text_equal_the_library(spark, vocabulary):
    rng = random.Random(1)
    letters = "abcdefghijklmnop éß'1.\n"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)]
    library = Tokenizer.from_file(b.tokenizer_file())
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in b.encode(rows, b.tokenizer_file(), decoded=True).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids, text
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_holds_exactly_its_words_and_shares_suffixes(tmp_path, vocabulary):
    stems = ["walk", "talk", "balk", "é", "a"]
    words = [stem + end for stem in stems for end in ("", "s", "ed", "ing")]
    path = tmp_path / "lexicon"
    path.write_bytes(b.compile_lexicon(words, vocabulary))
    lexicon = b.Lexicon(str(path))
    places = lexicon.places([*words, "", "wal", "walked!", "zebra", "éed"])
    assert sorted(places[: len(words)]) == list(range(len(words)))
    assert places[len(words) :].tolist() == [-1, -1, -1, -1, places[words.index("éed")]]
    assert len(lexicon.accepting) < 20
    for word, place in zip(words, places, strict=False):
        ids = lexicon.ids[lexicon.starts[place] : lexicon.starts[place + 1]]
        assert ids.tolist() == vocabulary.merge([word])[0].tolist()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert b.encode(none, b.tokenizer_file()).collect() == []


def test_round_trip_digests(spark, data_dir):
    from backbeat.sources.tables import table_path

    root = f"{data_dir}/sf0.001"
    library = Tokenizer.from_file(b.tokenizer_file())
    got = {r.doc_id: r for r in b.run_bpe_round_trip(spark, root).collect()}
    for row in spark.read.parquet(table_path(spark, root, "documents")).limit(50).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert got[row.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, False).encode()).hexdigest()
