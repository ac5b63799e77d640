"""Quality classifier over learned subword embeddings.

A text is the mean of the vectors of its words, of their character n-grams and
of a mark for repeated words, each found in a hashed table. A softmax layer turns the mean into the
probability of good quality. Table and layer are learned together by stochastic
gradient descent in numpy on a bounded sample of labelled texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.arrays import SpanHasher, chunks, text_bytes, word_spans
from backbeat.llm.language_id import fold
from backbeat.sources.tables import table_path

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Bytes of the character n-grams.
NGRAMS = (3, 5)
#: Labelled texts that training takes at most.
TRAINING_ROWS = 8000
EPOCHS = 8
RATE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of good quality that each bucket adds, and without any feature."""

    weights: np.ndarray
    bias: float


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of the texts by kind: their buckets, and how many come before
    each text (and in all).

    The kinds are words, the n-grams of each length (which may take in the white
    space around a word), and a mark for every word that repeats the one before.
    """
    data, ends = text_bytes(column)
    span = SpanHasher(data)
    starts, stops, firsts = word_spans(data, ends)
    words = span(starts, stops)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[firsts[:-1][firsts[:-1] < len(words)]] = False
    found = [(words, firsts), (np.zeros(int(again.sum()), np.uint64), np.searchsorted(np.flatnonzero(again), firsts))]
    space = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data == 32) | ((data >= 9) & (data <= 13)), out=space[1:])
    for n in NGRAMS:
        inner = np.zeros(len(data), bool)
        last = max(0, len(data) - n + 1)
        inner[:last] = space[n - 1 : n - 1 + last] == space[1 : 1 + last]
        for back in range(1, n):  # not across the end of a text
            inner[np.maximum(ends[1:] - back, 0)[ends[1:] >= back]] = False
        at = np.flatnonzero(inner)
        found.append((span(at, at + n) + np.uint64(n), np.searchsorted(at, ends)))
    return [((hashes >> np.uint64(48)).astype(np.uint16), firsts) for hashes, firsts in found]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text with their share of its features."""
    for batch in chunks(batches, "text"):
        kinds = features(batch.column("text"))
        ids, shares = [], []
        for k in range(batch.num_rows):
            own = np.concatenate([buckets[firsts[k] : firsts[k + 1]] for buckets, firsts in kinds])
            counts = np.bincount(own, minlength=1)
            distinct = np.flatnonzero(counts)
            ids.append(distinct.astype(np.uint16).tobytes())
            shares.append((counts[distinct] / max(len(own), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "label": batch.column("label").cast(pa.int32()),
                "ids": pa.array(ids, pa.binary()),
                "shares": pa.array(shares, pa.binary()),
            }
        )


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> QualityModel:
    """Learn embeddings and softmax layer from (label, buckets, shares)."""
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = EPOCHS * max(len(examples), 1), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            label, ids, shares = examples[k]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[ids]
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            # shares are small where a text is long; their norm evens out the step
            vectors[ids] -= np.outer(shares * (rate / (shares @ shares + 1e-6)), layer @ wrong) if len(ids) else 0
            layer -= rate * np.outer(mean, wrong)
            bias -= rate * 0.1 * wrong
    odds = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ odds).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null are
    ignored. Without any the model finds every text good with odds of one.
    """
    picked = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "label")
        .mapInArrow(_examples, "label int, ids binary, shares binary")
    )
    examples = [
        (row.label, np.frombuffer(row.ids, np.uint16), np.frombuffer(row.shares, np.float32))
        for row in sample.toLocalIterator()
    ]
    return fit(examples)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is good.

    Empty and null texts get the score of a text without features. Only
    ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": scores(batch.column("text"), shared.value)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents whose whole text is at least as likely good as bad, all
    columns kept. Rows are judged where they are read, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield batch.filter(pa.array(scores(batch.column("text"), shared.value) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of good quality of each text of an Arrow column."""
    totals, counts = np.zeros(len(column)), np.zeros(len(column))
    for buckets, firsts in features(column):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets])])
        totals += sums[firsts[1:]] - sums[firsts[:-1]]
        counts += np.diff(firsts)
    means = totals / np.maximum(counts, 1)
    return 1 / (1 + np.exp(-np.clip(means + model.bias, -50, 50)))


def quality_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third."""
    return labels.where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("label"))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table; a third is held out."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    labels = spark.read.parquet(table_path(spark, root, "labels"))
    scored = score_quality(docs, train(docs, quality_labels(labels)))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
