"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut only where they are longer than a sequence. The pieces are placed by
best-fit decreasing: longest first, each into the open sequence that it fills best. A
segment tree over the free room of open sequences finds that sequence in logarithmic
time.

Pieces of one length are interchangeable, so the driver places numbers of pieces, not
pieces: it reads how many there are of each length and writes down runs such as "the
next 500 pieces of length 90 go two each into sequences 1000 to 1249". Tasks number the
pieces of each length and look their places up. The result is that of placing all
documents one by one, at every size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from backbeat.llm.arrays import chunks
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Tokens of a sequence, and the id that ends every document.
SEQUENCE_TOKENS = 1024
END_ID = 2

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 20

#: How the tokenizer splits texts into words before it merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between other characters starts a new word for the tokenizer, so a
# text can be cut before it without changing any token.
_CUT = re.compile(r"(?<=\S) (?=\S)")


# --- Documents to pieces -------------------------------------------------------------


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that are encoded as they are within the whole."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class TextEncoder:
    """Token ids of texts as a byte-level tokenizer file has them.

    Where the file numbers its tokens in the order of its merges, they can serve as ranks,
    and a faster library gives the same ids. It gives up on very long runs of white
    space; the tokenizer itself encodes those texts.
    """

    def __init__(self, source: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        model = json.loads(source)
        ids, merges = model["model"]["vocab"], model["model"]["merges"]
        pairs = [merge if isinstance(merge, str) else " ".join(merge) for merge in merges]
        if [ids[pair.replace(" ", "")] for pair in pairs] != list(range(256, 256 + len(pairs))):
            raise ValueError("the tokenizer file does not number its tokens in the order of its merges")
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.fast = tiktoken.Encoding(
            "file",
            pat_str=WORDS,
            mergeable_ranks={_token_bytes(t): i for t, i in ids.items() if t not in special},
            special_tokens=special,
        )

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def document(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of the whole text, ended by ``end_id``."""
        parts = [self.ids(part) for part in text_parts(text or "")]
        return np.concatenate([*parts, [end_id]]).astype("<u4")


def _token_bytes(token: str) -> bytes:
    """The bytes that a token of the file stands for. Printable bytes are written as
    themselves and the others, in order, as the characters from 256 on."""
    return bytes(_BYTE_OF[character] for character in token)


_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED}
_BYTE_OF |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def cut_documents(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` of every piece.

    A document's ids are those of its whole text (null: empty) and ``end_id``. One of at
    most ``size`` ids is one piece; a longer one has pieces of ``size``, of which the
    first may be shorter. ``start`` counts the document's ids before the piece, and
    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. Repeated rows
    give repeated pieces. ``tokenizer_path`` is read by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in chunks(batches, "text"):
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.document(text, end_id)
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    parts.append(ids[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "token_ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary"
    )


# --- Placing pieces ------------------------------------------------------------------


class RoomTree:
    """Segment tree over the free room of open sequences."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, value: bool) -> None:
        """Say whether any open sequence has exactly this much room."""
        node = room + self.leaves
        self.open[node] = value
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length`` more tokens."""
        node = length + self.leaves
        while not self.open[node]:
            # go to the next subtree on the right
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass
class Placement:
    """Runs of pieces, longest first: the pieces from number ``first`` on go ``each``
    to a sequence, from ``sequence`` on, behind the ``offset`` tokens already there."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers."""
        run = np.searchsorted(self.first, numbers, "right") - 1
        nth = numbers - self.first[run]
        each = self.each[run]
        return self.sequence[run] + nth // each, self.offset[run] + nth % each * self.length[run]


def best_fit(counts: dict[int, int], size: int) -> Placement:
    """Place ``counts[length]`` pieces of every length, each into the open sequence
    with the least room that holds it, longest pieces first.

    While a sequence still holds another piece of the same length, it is also the
    tightest for it, so it takes as many as fit. Sequences with equal room are filled
    together.
    """
    tree = RoomTree(size)
    free: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences: first, how many
    runs, placed, sequences = [], 0, 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            free.setdefault(room, []).append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, many = size, sequences, -(-left // (size // length))
                sequences += many
            else:
                first, many = free[room].pop()
                if not free[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(many, left // each)
            rest = min(left - full * each, each) if full < many else 0
            runs.append((placed, each, first, size - room, length))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), many - full - bool(rest))
            placed += full * each + rest
            left -= full * each + rest
    return Placement(*np.array(runs, np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All columns and rows of ``pieces``, with the place of each in a sequence.

    ``length`` is a piece's number of tokens, from 1 to ``size``; anything else, null
    included, is an error. ``sequence_id`` numbers the sequences from 0, and ``offset``
    counts the tokens before the piece in its sequence, without gaps; columns of these
    names are replaced. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the task's pieces of each length."""
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            values, starts, many = np.unique(lengths[order], return_index=True, return_counts=True)
            before = np.array([seen[v] for v in values.tolist()], np.int64)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) + np.repeat(before - starts, many)
            seen.update(dict(zip(values.tolist(), many.tolist())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(nth)],
                ["row", "length", "task", "nth"],
            )

    schema = StructType([*rows.schema.fields, StructField("task", IntegerType()), StructField("nth", LongType())])
    folder = new_scratch_dir(spark, "pieces")
    rows.mapInArrow(number, schema).write.parquet(folder)
    numbered = spark.read.parquet(folder)

    many = numbered.groupBy("task", "length").agg(F.count(F.lit(1)).alias("many"))
    counts = {r.length: r.many for r in many.groupBy("length").agg(F.sum("many").alias("many")).limit(size + 2).collect()}
    if wrong := [length for length in counts if length is None or not 1 <= length <= size]:
        raise ValueError(f"pieces must have 1 to {size} tokens, not {wrong[0]}")
    placement = spark.sparkContext.broadcast(best_fit(counts, size))
    # numbers run through all pieces, longest first
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base, first = 0, {}
    for length in sorted(counts, reverse=True):
        first[length] = base
        base += counts[length]
    firsts = spark.createDataFrame(list(first.items()), "length long, base long")
    offsets = (
        many.select("task", "length", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
        .join(F.broadcast(firsts), "length")
        .select("task", "length", (F.col("base") + F.col("before")).alias("before"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = placement.value.places(batch.column("number").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"]
            )

    placed = numbered.join(offsets, ["task", "length"]).select("row", (F.col("before") + F.col("nth")).alias("number"))
    schema = StructType(
        [numbered.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )
    return placed.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``token_ids`` of every whole sequence of packed pieces."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("p"))
    whole = F.aggregate("p", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["token_ids"]))
    return parts.select("sequence_id", whole.alias("token_ids"))


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table; a checksum stands for each piece's ids."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    pieces = cut_documents(docs, tokenizer_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
