"""Ranked search: the documents that match each item best, by the terms they share.

A document is a vector of impacts, one for every term that some item asks for, and an
item a vector of weights; a score is their product. Documents are ordered by the length
of their vectors and cut into buckets. A bucket is passed over when even its longest
vector is too short to reach an item's worst score so far (Cauchy-Schwarz). In the other
buckets, an item's heaviest terms bound the score of every document, and only those that
can still enter the best are scored, exactly, in whole numbers.

The longest vectors of all are searched first, and the scores found there hold as bounds
for the rest, so that most tasks have little to send.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backbeat.llm.arrays import chunks
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path

#: Documents returned for each item.
TOP = 10

#: Items are searched in blocks of at most this many, with at most this many terms
#: unless a single item has more.
BLOCK_ITEMS = 4096
BLOCK_TERMS = 1 << 16

#: Documents whose vectors a task orders at a time, and those of a bucket.
ORDERED = 1 << 15
BUCKET = 2048

#: Share of the documents, those with the longest vectors, that is searched first.
FIRST_SHARE = 0.02

# Terms are runs of ASCII letters and digits and of bytes outside ASCII; A-Z count as a-z.
_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


# --- Items -----------------------------------------------------------------------------


@dataclass
class Block:
    """Items that are searched together: a number for each of their terms, and for each
    item its terms' numbers and how often it has them."""

    ids: list
    vocabulary: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]


def item_blocks(items: DataFrame) -> Iterator[Block]:
    """The items with at least one term, block by block. Repeated rows are one item."""
    block = Block([], {}, [])
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        words = terms(row.text)
        if not words:
            continue
        if len(block.ids) == BLOCK_ITEMS or block.ids and len(block.vocabulary) + len(set(words)) > BLOCK_TERMS:
            yield block
            block = Block([], {}, [])
        numbers = [block.vocabulary.setdefault(word, len(block.vocabulary)) for word in words]
        block.ids.append(row.item_id)
        block.items.append(np.unique(np.array(numbers, np.int64), return_counts=True))
    if block.ids:
        yield block


# --- Documents -------------------------------------------------------------------------


@dataclass
class TermCounts:
    """Which terms of a vocabulary texts hold, how often, and all terms of each text."""

    text: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    n: np.ndarray


def count_terms(texts: list[str | None], vocabulary: dict[bytes, int]) -> TermCounts:
    found, sizes = [], np.zeros(len(texts), np.int64)
    width = len(vocabulary) + 1
    for at, text in enumerate(texts):
        words = terms(text)
        sizes[at] = len(words)
        numbers = np.array([vocabulary.get(word, -1) for word in words], np.int64)
        found.append(numbers[numbers >= 0] + at * width)
    keys, tf = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
    return TermCounts(keys // width, keys % width, tf, sizes)


def corpus_counts(docs: DataFrame, vocabulary) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each term of
    the broadcast vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # behind the terms: documents with any term, and terms in all
        totals = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in chunks(batches, "text"):
            counts = count_terms(batch.column("text").to_pylist(), vocabulary.value)
            totals[:-2] += np.bincount(counts.term, minlength=len(totals) - 2)
            totals[-2] += np.count_nonzero(counts.n)
            totals[-1] += counts.n.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "many"])

    found = docs.select("text").mapInArrow(count, "term long, many long")
    totals = {r.term: r.many for r in found.groupBy("term").agg(F.sum("many").alias("many")).collect()}
    size = len(vocabulary.value)
    return totals.pop(size, 0), totals.pop(size + 1, 0), totals


def impact_vectors(docs: DataFrame, vocabulary, documents: int, length: int) -> DataFrame:
    """``doc_id``, the ``length`` of the document's vector, and its ``terms`` and their
    ``impacts``, packed as unsigned 32-bit integers. Documents without any of the terms
    are left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            counts = count_terms(batch.column("text").to_pylist(), vocabulary.value)
            # 75 * n * N can leave 64 bits in a very large corpus
            damping = np.array([25 + 75 * n * documents // length for n in counts.n.tolist()], np.int64)
            impact = 1_000_000_000 * counts.tf // (1000 * counts.tf + 8 * damping[counts.text])
            rows, starts = np.unique(counts.text, return_index=True)
            ends = np.append(starts[1:], len(impact))
            squares = np.add.reduceat(impact.astype(float) ** 2, starts) if len(rows) else np.zeros(0)
            term, value = counts.term.astype("<u4"), impact.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array(np.sqrt(squares)),
                    pa.array([term[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                    pa.array([value[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "length", "terms", "impacts"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(build, "doc_id long, length double, terms binary, impacts binary")


# --- Search ----------------------------------------------------------------------------


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, in a row."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ItemSearch:
    """One item's weights, heaviest first, and its best documents so far."""

    def __init__(self, term: np.ndarray, weight: np.ndarray, least: int, top: int):
        order = np.argsort(-weight, kind="stable")
        self.term, self.weight, self.top = term[order], weight[order], top
        # length of what is left of the item's vector behind its first terms
        squares = np.append(self.weight.astype(float) ** 2, 0)
        self.rest = np.sqrt(np.cumsum(squares[::-1])[::-1])
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = max(1, least)  # score that a document must reach

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        best = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.top:
            self.least = max(self.least, int(self.scores[-1]))


@dataclass
class Vectors:
    """Impact vectors of documents, longest first."""

    ids: np.ndarray
    length: np.ndarray
    ends: np.ndarray
    term: np.ndarray
    impact: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        table = table.take(pa.array(np.argsort(-table.column("length").to_numpy(), kind="stable")))
        packed = table.column("terms").to_pylist()
        return cls(
            table.column("doc_id").fill_null(_NO_ID).to_numpy(),
            table.column("length").to_numpy(),
            np.cumsum([0, *(len(p) // 4 for p in packed)]),
            np.frombuffer(b"".join(packed), "<u4").astype(np.int64),
            np.frombuffer(b"".join(table.column("impacts").to_pylist()), "<u4").astype(np.int64),
        )


def search_bucket(vectors: Vectors, first: int, last: int, items: list[ItemSearch], width: int) -> int:
    """Offer the documents from ``first`` to ``last`` to all items. Returns how many
    scores were worked out in full."""
    start, end = vectors.ends[first], vectors.ends[last]
    term, impact = vectors.term[start:end], vectors.impact[start:end]
    row = np.repeat(np.arange(last - first), np.diff(vectors.ends[first : last + 1]))
    lists = np.argsort(term, kind="stable")
    edges = np.searchsorted(term[lists], np.arange(width + 1))
    length, longest = vectors.length[first:last], vectors.length[first]
    dense, scored = np.zeros(width, np.int64), 0
    for item in items:
        least = item.least * (1 - 1e-9)  # bounds are rounded, scores are not
        if item.rest[0] * longest < least:
            continue
        # the terms behind these cannot reach the least score by themselves
        heavy = int(np.argmax(item.rest * longest < least))
        chosen = item.term[:heavy]
        sizes = edges[chosen + 1] - edges[chosen]
        at = lists[_ranges(edges[chosen], edges[chosen + 1])]
        part = np.bincount(row[at], impact[at] * np.repeat(item.weight[:heavy], sizes), last - first)
        seen = np.bincount(row[at], impact[at].astype(float) ** 2, last - first)
        bound = part + item.rest[heavy] * np.sqrt(np.maximum(length**2 - seen, 0) + 1e-9 * length**2)
        near = np.flatnonzero((part > 0) & (bound >= least))
        if not len(near):
            continue
        starts, ends = vectors.ends[first + near], vectors.ends[first + near + 1]
        own = _ranges(starts, ends)
        dense[item.term] = item.weight
        scores = np.add.reduceat(dense[vectors.term[own]] * vectors.impact[own], np.cumsum(ends - starts) - (ends - starts))
        dense[item.term] = 0
        scored += len(near)
        item.add(scores, vectors.ids[first + near])
    return scored


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ORDERED rows."""
    held, many = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ORDERED):
            held.append(batch.slice(start, ORDERED))
            many += held[-1].num_rows
            if many >= ORDERED:
                yield pa.Table.from_batches(held)
                held, many = [], 0
    if many:
        yield pa.Table.from_batches(held)


def best_of(vectors: DataFrame, items, least: dict[int, int], width: int, top: int) -> DataFrame:
    """``item`` (its number in the block), ``doc_id`` and ``score`` of each task's best
    documents; ``least`` holds scores that an item's documents must reach."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [ItemSearch(term, weight, least.get(k, 0), top) for k, (term, weight) in enumerate(items.value)]
        for table in _gathered(batches):
            found = Vectors.of(table)
            for first in range(0, len(found.ids), BUCKET):
                search_bucket(found, first, min(first + BUCKET, len(found.ids)), own, width)
        ids = np.concatenate([item.ids for item in own])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(own)), [len(item.ids) for item in own])),
                pa.array(ids, mask=ids == _NO_ID),
                pa.array(np.concatenate([item.scores for item in own])),
            ],
            ["item", "doc_id", "score"],
        )

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, block: Block, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(block.vocabulary)
    documents, length, held = corpus_counts(docs, vocabulary)
    weights = np.zeros(len(block.vocabulary), np.int64)
    for term, many in held.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * many + 1)))
    items = spark.sparkContext.broadcast([(term, many * weights[term]) for term, many in block.items])

    folder = new_scratch_dir(spark, "impacts")
    impact_vectors(docs, vocabulary, documents, max(length, 1)).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    edge = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    longest = vectors.where(F.col("length") >= edge)
    first = best_of(longest, items, {}, len(weights), top).withColumn("rank", F.row_number().over(best))
    first = spark.createDataFrame(first.where(F.col("rank") <= top).collect(), first.schema)
    least = {r.item: r.score for r in first.where(F.col("rank") == top).collect()}
    rest = best_of(vectors.where(F.col("length") < edge), items, least, len(weights), top)
    found = first.drop("rank").unionByName(rest).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``.

    ``docs`` has ``doc_id``, a whole number, and ``text``; ``items`` has ``item_id`` and
    ``text``. All documents are searched, in whole texts. A score is above 0; equal ones
    go by ascending id, null last. An item with fewer matches has fewer rows; one without
    terms (null, empty or only signs) has none, and neither has an empty table. Repeated
    items are one; repeated documents each count and are each returned. An id that stands
    with several texts is ranked for each of them.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    folder = new_scratch_dir(spark, "ranking")
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in item_blocks(items):
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        ranked = _search_block(docs, block, top).join(F.broadcast(ids), "item")
        ranked.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """Rank the whole ``documents`` table for every item of ``benchmark``."""
    return search(
        spark.read.parquet(table_path(spark, root, "documents")),
        spark.read.parquet(table_path(spark, root, "benchmark")),
    )
