"""Byte-pair encoding through a compiled lexicon of frequent words.

The corpus' frequent words are compiled into a minimal acyclic transducer: words
share prefixes and suffixes, and the numbers on a word's arcs add up to the place
of its token ids. Tasks memory-map that file and walk it for all words of a batch
at once. Words outside the lexicon are merged pair by pair, by the same ranks, so
every text gets exactly the ids of the tokenizer file.
"""

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.arrays import chunks
from backbeat.sources.fs import _fs_and_path, new_scratch_dir
from backbeat.sources.tables import table_path

#: Most frequent words that the lexicon holds.
LEXICON_WORDS = 1 << 17
#: Longer words (in bytes) are never in the lexicon.
LEXICON_BYTES = 64
#: Distinct words a task counts before it passes its counts on.
COUNTED_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

#: Characters for which Python's rules are sure to equal the tokenizer's; texts
#: with any other character go through the tokenizer's own normalizer.
_UNUSUAL = re.compile("[^\t\n\r -~¡-ɏ]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """The tokenizer file, with its merges as arrays."""

    source: str

    @cached_property
    def file(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def specials(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in self.file["added_tokens"]}

    @cached_property
    def tokens(self) -> list[str]:
        ids = self.file["model"]["vocab"] | self.specials
        tokens = [""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            tokens[number] = token
        return tokens

    @cached_property
    def bytes(self) -> np.ndarray:
        """Token id of each byte inside a word (row 0) and at its end (row 1)."""
        ids, end = self.file["model"]["vocab"], self.file["model"]["end_of_word_suffix"]
        characters = _byte_characters()
        return np.array([[ids[c] for c in characters], [ids[c + end] for c in characters]])

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs as ``left << 32 | right`` in order, with their ranks and results."""
        ids = self.file["model"]["vocab"]
        pairs = [(ids[a] << 32 | ids[b], ids[a + b]) for a, b in self.file["model"]["merges"]]
        keys, results = np.array(pairs, np.int64).T
        order = np.argsort(keys)
        return keys[order], order, results[order]

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.source)

    @cached_property
    def _split(self):
        return regex.compile(self.file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @cached_property
    def _special(self):
        return re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")

    def words(self, text: str | None) -> list[str]:
        """Normalised words of a whole text; special tokens stay in one piece."""
        if not text:
            return []
        if "<|" in text:
            parts = self._special.split(text)
            if len(parts) > 1:
                return [w for p in parts for w in ([p] if p in self.specials else self.words(p))]
        if not _UNUSUAL.search(text):
            return self._split.findall(text.lower())
        normal = self.library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has.

        Every round joins each word's pair of lowest rank wherever it stands.
        Pairs made by a merge always rank higher than the merge itself, so this
        gives the same ids as joining one pair at a time.
        """
        keys, ranks, results = self.merges
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.bytes[0][np.frombuffer(b"".join(encoded), np.uint8)]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.bytes[1][np.frombuffer(b"".join(e[-1:] for e in encoded), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            known = (keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, ranks[at], len(keys)), len(keys))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            spread = np.repeat(lowest, np.diff(np.append(starts, len(word))))
            open_ = spread < len(keys)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            chosen = np.flatnonzero((rank == spread) & open_)
            if not len(chosen):
                break
            # in a run of overlapping pairs every second one is joined
            fresh = np.append(True, np.diff(chosen) != 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = results[at[chosen]]
            open_[chosen + 1] = False
            symbols, word = symbols[open_], word[open_]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def compile_lexicon(words: list[str], vocabulary: Vocabulary) -> bytes:
    """The minimal acyclic transducer of distinct words with their token ids.

    Words are added in byte order. Once the next word leaves a branch, its states
    are final and merge with equal ones from the end on. An arc carries the number
    of words that come before those behind it, so the numbers on a word's path add
    up to its place in order.
    """
    words = sorted(words, key=str.encode)
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[tuple[list, list]] = [([False], [])]  # (accepts, arcs) of the open states

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            accepts, arcs = path.pop()
            path[-1][1].append((word[len(path) - 1], add(accepts, arcs)))

    def add(accepts: list, arcs: list) -> int:
        key = (accepts[0], *arcs)
        if key not in states:
            states[key] = len(states)
            sizes.append(accepts[0] + sum(sizes[target] for _, target in arcs))
        return states[key]

    last = b""
    for word in map(str.encode, words):
        close(len(os.path.commonprefix([last, word])), last)
        path.extend(([False], []) for _ in range(len(word) - len(path) + 1))
        path[-1][0][0] = True
        last = word
    close(0, last)
    root = add(*path[0])
    arcs, accepting = [], np.zeros(len(states), np.int64)
    for (accepts, *own), state in states.items():
        accepting[state] = before = int(accepts)
        for byte, target in own:
            arcs.append((state << 8 | byte, target, before))
            before += sizes[target]
    ids, counts = vocabulary.merge(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    parts = [*np.array(arcs, np.int64).reshape(-1, 3).T, accepting, np.append(0, np.cumsum(counts)), ids]
    header = np.array([root, *map(len, parts)], np.int64)
    return b"".join(np.ascontiguousarray(part, np.int64).tobytes() for part in (header, *parts))


class Lexicon:
    """A compiled lexicon, memory-mapped from its file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        self.root = int(data[0])
        ends = 7 + np.cumsum(data[1:7])
        self.keys, self.targets, self.before, self.accepting, self.starts, self.ids = (
            data[end - size : end] for end, size in zip(ends, data[1:7], strict=True)
        )

    def places(self, words: list[str]) -> np.ndarray:
        """Place of every word in the lexicon, or -1."""
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        firsts = np.cumsum(sizes) - sizes
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        found = np.full(len(words), -1)
        walking, depth = np.arange(len(words)), 0
        while len(walking) and len(self.keys):
            ended = sizes[walking] == depth
            home = walking[ended]
            found[home] = np.where(self.accepting[state[home]] > 0, place[home], -1)
            walking = walking[~ended]
            key = state[walking] << 8 | data[firsts[walking] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes = self.keys[at] == key
            walking, at = walking[goes], at[goes]
            state[walking] = self.targets[at]
            place[walking] += self.before[at]
            depth += 1
        return found


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode_texts(texts: list[str | None], vocabulary: Vocabulary, lexicon: Lexicon) -> list[np.ndarray]:
    """Token ids of every text."""
    numbers = _Numbers()
    codes, sizes = [], []
    for text in texts:
        words = vocabulary.words(text)
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if not numbers:
        return [np.zeros(0, np.int64)] * len(texts)
    words = list(numbers)
    places = lexicon.places(words)
    unseen = np.flatnonzero(places < 0)
    special = [n for n in unseen if words[n] in vocabulary.specials]
    unseen = np.setdiff1d(unseen, special)
    merged, sizes = vocabulary.merge([words[n] for n in unseen])
    pool = np.concatenate([lexicon.ids, merged, list(vocabulary.specials.values())]).astype(np.int64)
    starts, counts = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    seen = places >= 0
    starts[seen] = lexicon.starts[places[seen]]
    counts[seen] = lexicon.starts[places[seen] + 1] - starts[seen]
    starts[unseen] = len(lexicon.ids) + np.cumsum(sizes) - sizes
    counts[unseen] = sizes
    order = list(vocabulary.specials)
    for n in special:
        starts[n] = len(lexicon.ids) + len(merged) + order.index(words[n])
    found = []
    for code in codes:
        own = counts[code]
        ends = np.cumsum(own)
        found.append(pool[np.repeat(starts[code] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)])
    return found


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The tokens in a row with spaces between them, as the tokenizer file,
    which names no decoder, has it."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word`` and ``n`` over all texts. Tasks count ahead of the shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.source)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = Vocabulary(shared.value), Counter()
        for batch in chunks(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(own.words(text))
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, vocabulary: Vocabulary) -> str:
    """Compile the frequent words of all texts and send the file to the executors.

    Returns the name under which tasks find it.
    """
    spark = docs.sparkSession
    frequent = (
        count_words(docs, vocabulary)
        .where((F.col("n") > 1) & (F.octet_length("word") <= LEXICON_BYTES))
        .orderBy(F.desc("n"), "word")
        .limit(LEXICON_WORDS)
    )
    words = [row.word for row in frequent.select("word").collect() if row.word not in vocabulary.specials]
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{new_scratch_dir(spark, 'lexicon')}/{name}"
    fs, target = _fs_and_path(spark, path)
    out = fs.create(target)
    try:
        out.write(bytearray(compile_lexicon(words, vocabulary)))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every whole text, and with
    ``decoded`` also the text that the ids stand for.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. Null
    and empty texts have none. ``tokenizer_path`` is read by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    name = share_lexicon(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, lexicon = Vocabulary(shared.value), Lexicon(SparkFiles.get(name))
        for batch in chunks(batches, "text"):
            ids = encode_texts(batch.column("text").to_pylist(), own, lexicon)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "token_ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
            }
            if decoded:
                columns["decoded"] = pa.array([decode_ids(i, own) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, token_ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; digests of both results."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    return encode(docs, tokenizer_file(), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
